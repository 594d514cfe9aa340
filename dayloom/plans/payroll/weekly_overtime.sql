-- uses: current_entries, standard_calendar
SELECT
    employee_id,
    week_start,
    pay_period_start,
    coalesce(sum(hours_worked), 0)::DECIMAL(18, 2) AS total_hours,
    (total_hours - weekly_hours)::DECIMAL(18, 2) AS overtime_hours
FROM current_entries
JOIN standard_calendar ON dt = work_date
JOIN employees USING (employee_id)
GROUP BY employee_id, week_start, pay_period_start, weekly_hours
HAVING overtime_hours > 0
