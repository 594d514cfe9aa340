-- uses: standard_holidays
SELECT visit_id, arrived_at::DATE AS dt, holiday_name IS NOT NULL AS is_holiday, holiday_name
FROM visits
LEFT JOIN standard_holidays ON standard_holidays.dt = arrived_at::DATE
