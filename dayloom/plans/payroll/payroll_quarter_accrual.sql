-- uses: current_entries, standard_calendar
SELECT
    office_id,
    quarter_end,
    pay_period_end,
    coalesce(sum(hours_worked), 0)::DECIMAL(18, 2) AS accrued_hours,
    round(coalesce(sum(hours_worked * hourly_rate), 0), 2)::DECIMAL(20, 2) AS accrued_pay,
    count(*) - count(hourly_rate) AS unpriced_entries
FROM current_entries
JOIN standard_calendar ON dt = work_date
LEFT JOIN employees USING (employee_id)
WHERE pay_period_end > quarter_end
GROUP BY ALL
