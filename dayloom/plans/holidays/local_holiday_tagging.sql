-- uses: standard_calendar, rule_set_holidays
SELECT
    visit_id,
    office_id,
    dt,
    own.holiday_name AS local_holiday_name,
    is_weekend OR is_holiday OR own.holiday_name IS NOT NULL AS is_day_off
FROM visits
LEFT JOIN offices USING (office_id)
LEFT JOIN standard_calendar ON dt = arrived_at::DATE
LEFT JOIN rule_set_holidays AS own USING (rule_set_id, dt)
