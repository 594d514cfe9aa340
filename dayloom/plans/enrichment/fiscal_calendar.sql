-- uses: standard_calendar
SELECT visit_id, dt, fiscal_year, fiscal_month, fiscal_quarter, fiscal_quarter_label
FROM visits
LEFT JOIN standard_calendar ON dt = arrived_at::DATE
