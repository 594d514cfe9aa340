-- uses: unique_visits, standard_calendar
SELECT
    office_id,
    fiscal_year,
    fiscal_month,
    count(*) FILTER (loaded_at < DATE '2024-04-01') AS visits_before,
    count(*) AS visit_count,
    coalesce(sum(fee), 0)::DECIMAL(20, 2) AS total_fee,
    CASE
        WHEN visits_before = 0 THEN 'new'
        WHEN visits_before = visit_count THEN 'unchanged'
        ELSE 'restated'
    END AS refresh_state
FROM unique_visits
JOIN standard_calendar USING (dt)
GROUP BY office_id, fiscal_year, fiscal_month
