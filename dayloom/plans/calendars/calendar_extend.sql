-- uses: standard_calendar
SELECT
    date_key,
    dt,
    holiday_name,
    fiscal_quarter_label,
    pay_period_start,
    year NOT BETWEEN 2005 AND 2034 AS is_added
FROM standard_calendar
WHERE year BETWEEN 1900 AND 2099 AND year IN (
    SELECT * FROM generate_series(2005, 2034)
    UNION SELECT year(arrived_at) FROM visits
    UNION SELECT year(work_date) FROM timesheets
    UNION SELECT year(opened_at) FROM service_cases
    UNION SELECT year(valid_from) FROM permits
)
