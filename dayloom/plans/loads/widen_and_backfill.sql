-- uses: standard_calendar
SELECT
    permits.*,
    coalesce(fiscal_quarter_label, '') AS fiscal_quarter_label,
    coalesce(pay_period_label, '') AS pay_period_label,
    coalesce(week_label, '') AS week_label,
    week_type,
    pay_period_end,
    pay_period_start,
    week_start,
    week_end
FROM permits
LEFT JOIN standard_calendar ON dt = valid_from AND year BETWEEN 2005 AND 2034
