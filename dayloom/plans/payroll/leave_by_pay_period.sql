-- uses: leave_days
SELECT
    leave_id,
    pay_period_start,
    employee_id,
    min(dt) AS first_date,
    max(dt) AS last_date,
    count(*)::INT AS calendar_days,
    count_if(is_business_day)::INT AS business_days
FROM leave_days
GROUP BY ALL
