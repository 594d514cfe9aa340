-- Each day up to the report date that each usable leave covers.
-- uses: standard_calendar
SELECT leave_id, employee_id, dt, pay_period_start, is_business_day
FROM leave_spans
JOIN standard_calendar ON dt BETWEEN starts_on AND least(ends_on, DATE '2025-03-31')
WHERE year(starts_on) >= 2005
