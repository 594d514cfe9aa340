-- uses: unique_visits, standard_calendar
SELECT
    office_id,
    dt,
    day_fee::DECIMAL(20, 2) AS day_fee,
    (sum(day_fee) OVER (PARTITION BY office_id, pay_period_start ORDER BY dt))::DECIMAL(20, 2)
        AS pay_period_to_date,
    (sum(day_fee) OVER (PARTITION BY office_id, month_start ORDER BY dt))::DECIMAL(20, 2)
        AS month_to_date,
    (sum(day_fee) OVER (PARTITION BY office_id, quarter_start ORDER BY dt))::DECIMAL(20, 2)
        AS quarter_to_date,
    (sum(day_fee) OVER (PARTITION BY office_id, fiscal_year ORDER BY dt))::DECIMAL(20, 2)
        AS fiscal_year_to_date
FROM (SELECT office_id, dt, coalesce(sum(fee), 0) AS day_fee FROM unique_visits GROUP BY ALL)
JOIN standard_calendar USING (dt)
