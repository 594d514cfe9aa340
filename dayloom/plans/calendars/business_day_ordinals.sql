-- uses: calendar_dimensions_by_spec
SELECT
    calendar_id,
    dt,
    (rank() OVER (PARTITION BY calendar_id, month_start ORDER BY dt))::INT AS day_in_month,
    (rank() OVER (PARTITION BY calendar_id, month_start ORDER BY dt DESC))::INT - 1
        AS left_in_month,
    (rank() OVER (PARTITION BY calendar_id, fiscal_year ORDER BY dt))::INT AS day_in_fiscal_year,
    dt = max(dt) OVER (PARTITION BY calendar_id, pay_period_start) AS closes_pay_period
FROM calendar_dimensions_by_spec
WHERE NOT is_weekend AND NOT is_holiday
