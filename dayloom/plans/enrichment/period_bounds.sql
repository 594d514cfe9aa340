-- uses: standard_calendar
SELECT
    case_id, dt, month_start, month_end, quarter_start, quarter_end, year_start, year_end,
    next_month_start, next_year_start
FROM service_cases
LEFT JOIN standard_calendar ON dt = opened_at::DATE
