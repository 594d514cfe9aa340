-- uses: standard_calendar
SELECT
    visit_id, dt, date_key, day_of_month, day_of_year, month, quarter, year, day_of_week,
    is_weekend, weekday_occurrence
FROM visits
LEFT JOIN standard_calendar ON dt = arrived_at::DATE
