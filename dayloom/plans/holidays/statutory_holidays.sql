-- uses: current_entries, standard_holidays
SELECT
    employee_id,
    work_date,
    holiday_name,
    count(*) AS entry_count,
    coalesce(sum(hours_worked), 0)::DECIMAL(18, 2) AS total_hours
FROM current_entries
JOIN standard_holidays ON dt = work_date AND kind = 'statutory'
GROUP BY ALL
