-- uses: unique_visits, standard_calendar
SELECT
    grouping(district) = 1 AS all_districts,
    district,
    ['month', 'quarter', 'year', 'total'][
        1 + grouping(fiscal_year) + grouping(fiscal_quarter) + grouping(fiscal_month)
    ] AS time_level,
    fiscal_year,
    fiscal_quarter,
    fiscal_month,
    count(*) AS visit_count,
    count(DISTINCT person_id) AS visitor_count,
    coalesce(sum(fee), 0)::DECIMAL(20, 2) AS total_fee
FROM unique_visits
JOIN standard_calendar USING (dt)
LEFT JOIN offices USING (office_id)
GROUP BY ROLLUP (district), ROLLUP (fiscal_year, fiscal_quarter, fiscal_month)
HAVING count(*) > 0
