WITH sources(source_column, dates) AS (
    SELECT 'visits.arrived_at', list(arrived_at::DATE) FROM visits
    UNION ALL SELECT 'timesheets.work_date', list(work_date) FROM timesheets
    UNION ALL SELECT 'service_cases.opened_at', list(opened_at::DATE) FROM service_cases
    UNION ALL SELECT 'service_cases.closed_at', list(closed_at::DATE) FROM service_cases
    UNION ALL SELECT 'permits.valid_from', list(valid_from) FROM permits
)
SELECT source_column, counts.*
FROM sources, LATERAL (
    SELECT
        count(*) AS row_count,
        count(*) FILTER (dt IS NULL) AS null_rows,
        count(*) FILTER (year(dt) < 2005) AS rows_before,
        count(*) FILTER (year(dt) BETWEEN 2005 AND 2034) AS rows_inside,
        count(*) FILTER (year(dt) > 2034) AS rows_after,
        count(DISTINCT dt) FILTER (year(dt) BETWEEN 2005 AND 2034) AS days_inside,
        min(dt) AS first_date,
        max(dt) AS last_date
    FROM (SELECT unnest(dates) AS dt)
) AS counts
