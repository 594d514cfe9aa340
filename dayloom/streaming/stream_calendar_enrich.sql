-- uses: standard_calendar
SELECT
    visit_id,
    dt IS NOT NULL AS in_calendar,
    date_key,
    is_weekend,
    holiday_name,
    fiscal_quarter_label,
    week_start,
    pay_period_start
FROM visits
LEFT JOIN standard_calendar ON dt = arrived_at::DATE AND year BETWEEN 2005 AND 2034
