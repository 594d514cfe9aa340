-- uses: standard_calendar
SELECT entry_id, revision, employee_id, work_date, hours_worked, pay_code, pay_period_start
FROM (SELECT DISTINCT ON (entry_id) * FROM timesheets ORDER BY entry_id, revision DESC)
LEFT JOIN standard_calendar ON dt = work_date
WHERE NOT is_void
