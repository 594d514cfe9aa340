-- uses: standard_calendar
SELECT entry_id, revision, work_date, pay_period_start, pay_period_end, pay_period_label
FROM timesheets
LEFT JOIN standard_calendar ON dt = work_date
