-- The dimension's columns, and is_business_day, for every day of 1898 to 2101.
-- uses: standard_holidays
WITH days AS (
    SELECT
        range::DATE AS dt,
        dt - dayofweek(dt)::INT AS sunday,
        time_bucket(INTERVAL 28 DAYS, dt, DATE '2004-12-26') AS period,
        dt - INTERVAL 3 MONTHS AS lagged
    FROM range(DATE '1898-01-01', DATE '2102-01-01', INTERVAL 1 DAY)
)
SELECT
    strftime(dt, '%Y%m%d')::INT AS date_key,
    dt,
    day(dt)::TINYINT AS day_of_month,
    CASE
        WHEN day(dt) IN (1, 21, 31) THEN 'st'
        WHEN day(dt) IN (2, 22) THEN 'nd'
        WHEN day(dt) IN (3, 23) THEN 'rd'
        ELSE 'th'
    END AS day_suffix,
    (dayofweek(dt) + 1)::TINYINT AS day_of_week,
    dayname(dt) AS day_name,
    isodow(dt) >= 6 AS is_weekend,
    holiday_name IS NOT NULL AS is_holiday,
    holiday_name,
    ((day(dt) - 1) // 7 + 1)::TINYINT AS weekday_occurrence,
    dayofyear(dt)::SMALLINT AS day_of_year,
    (count_if(dt = sunday OR day(dt) = 1) OVER month_so_far)::TINYINT AS week_of_month,
    (count_if(dt = sunday OR dayofyear(dt) = 1) OVER year_so_far)::TINYINT AS week_of_year,
    week(dt)::TINYINT AS iso_week,
    month(dt)::TINYINT AS month,
    monthname(dt) AS month_name,
    quarter(dt)::TINYINT AS quarter,
    ['First', 'Second', 'Third', 'Fourth'][quarter(dt)] AS quarter_name,
    year(dt)::INT AS year,
    strftime(dt, '%m%Y') AS month_code,
    strftime(dt, '%b%Y') AS month_label,
    date_trunc('month', dt)::DATE AS month_start,
    last_day(dt) AS month_end,
    date_trunc('quarter', dt)::DATE AS quarter_start,
    last_day(make_date(year(dt), 3 * quarter(dt), 1)) AS quarter_end,
    make_date(year(dt), 1, 1) AS year_start,
    make_date(year(dt), 12, 31) AS year_end,
    last_day(dt) + 1 AS next_month_start,
    make_date(year(dt) + 1, 1, 1) AS next_year_start,
    (year(lagged) + 1)::INT AS fiscal_year,
    month(lagged)::TINYINT AS fiscal_month,
    quarter(lagged)::TINYINT AS fiscal_quarter,
    printf('FY%d-%02d QTR%d', year(lagged), fiscal_year % 100, fiscal_quarter)
        AS fiscal_quarter_label,
    printf(
        '%.3s %2d - %.3s %2d %d',
        monthname(period), day(period), monthname(period + 27), day(period + 27), year(period + 27)
    ) AS pay_period_label,
    regexp_replace(
        strftime(sunday, '%b %-d - ') || strftime(sunday + 6, '%b %-d'), '\b(\d)\b', ' \1 ', 'g'
    ) AS week_label,
    NULL::VARCHAR AS week_type,
    period + 27 AS pay_period_end,
    period AS pay_period_start,
    sunday AS week_start,
    sunday + 6 AS week_end,
    NOT is_weekend AND NOT is_holiday AS is_business_day
FROM days
LEFT JOIN standard_holidays USING (dt)
WINDOW
    month_so_far AS (PARTITION BY last_day(dt) ORDER BY dt),
    year_so_far AS (PARTITION BY year(dt) ORDER BY dt)
