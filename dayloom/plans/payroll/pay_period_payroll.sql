-- uses: current_entries, standard_calendar
SELECT
    employee_id,
    pay_period_start,
    pay_period_label,
    coalesce(sum(hours_worked) FILTER (is_business_day), 0)::DECIMAL(18, 2) AS regular_hours,
    coalesce(sum(hours_worked) FILTER (is_weekend AND NOT is_holiday), 0)::DECIMAL(18, 2)
        AS weekend_hours,
    coalesce(sum(hours_worked) FILTER (is_holiday), 0)::DECIMAL(18, 2) AS holiday_hours,
    round(sum(coalesce(hours_worked, 0) * hourly_rate), 2)::DECIMAL(20, 2) AS base_pay
FROM current_entries
JOIN standard_calendar ON dt = work_date
LEFT JOIN employees USING (employee_id)
GROUP BY ALL
