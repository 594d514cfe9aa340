-- uses: standard_calendar
SELECT visit_id, dt, week_of_year, week_of_month, iso_week, isoyear(dt)::INT AS iso_year
FROM visits
LEFT JOIN standard_calendar ON dt = arrived_at::DATE
