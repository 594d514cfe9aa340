-- uses: current_entries, standard_calendar
SELECT
    entry_id,
    employee_id,
    work_date,
    (count(DISTINCT week_start) OVER month_so_far)::TINYINT AS observed_week
FROM current_entries
JOIN standard_calendar ON dt = work_date
WINDOW month_so_far AS (PARTITION BY employee_id, month_start ORDER BY dt)
