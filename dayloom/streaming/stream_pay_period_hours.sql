-- uses: current_entries, standard_calendar
SELECT
    employee_id,
    pay_period_start,
    count(*) AS entry_count,
    coalesce(sum(hours_worked), 0)::DECIMAL(18, 2) AS total_hours
FROM current_entries
JOIN standard_calendar ON dt = work_date
GROUP BY ALL
