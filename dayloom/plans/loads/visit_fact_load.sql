-- uses: standard_calendar
SELECT DISTINCT
    visit_id,
    CASE
        WHEN dt IS NOT NULL THEN 'loaded'
        WHEN year(arrived_at) < 2005 THEN 'before_calendar'
        WHEN year(arrived_at) > 2034 THEN 'after_calendar'
        ELSE 'no_date'
    END AS status,
    date_key,
    fiscal_year,
    fiscal_quarter,
    office_id,
    fee
FROM visits
LEFT JOIN standard_calendar ON dt = arrived_at::DATE AND year BETWEEN 2005 AND 2034
