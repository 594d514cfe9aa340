-- uses: current_entries, reporting_days
SELECT employee_id, dt, pay_period_start
FROM employees
JOIN reporting_days ON dt BETWEEN hired_on AND coalesce(left_on, DATE '9999-12-31')
WHERE is_business_day
    AND NOT EXISTS (
        SELECT * FROM current_entries WHERE employee_id = employees.employee_id AND work_date = dt
    )
    AND NOT EXISTS (
        SELECT *
        FROM leave_spans
        WHERE employee_id = employees.employee_id AND dt BETWEEN starts_on AND coalesce(ends_on, dt)
    )
