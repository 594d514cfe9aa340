-- uses: standard_calendar
SELECT visit_id, dt, week_start, week_end, week_label
FROM visits
LEFT JOIN standard_calendar ON dt = arrived_at::DATE
