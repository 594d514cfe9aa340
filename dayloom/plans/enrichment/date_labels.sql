-- uses: standard_calendar
SELECT
    visit_id, dt, day_suffix, day_name, month_name, quarter_name, month_code, month_label,
    strftime(dt, '%Y%m%d') AS compact_text,
    strftime(dt, '%m/%d/%Y') AS us_text
FROM visits
LEFT JOIN standard_calendar ON dt = arrived_at::DATE
