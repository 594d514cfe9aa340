-- uses: reporting_days, standard_calendar
SELECT
    office_id,
    pay_period_start,
    count(DISTINCT employee_id) AS staff_count,
    count(*) FILTER (dt = hired_on) AS hires,
    count(*) FILTER (dt = left_on) AS leavers,
    count(*) / 28 AS mean_headcount
FROM employees
JOIN standard_calendar ON dt BETWEEN hired_on AND coalesce(left_on, DATE '9999-12-31')
WHERE pay_period_start IN (SELECT pay_period_start FROM reporting_days)
GROUP BY ALL
