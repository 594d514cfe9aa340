-- uses: plausible_cases, reporting_days
SELECT
    grid.office_id,
    dt,
    count(*) FILTER (opened_on = dt) AS opened_cases,
    count(*) FILTER (closed_on = dt) AS closed_cases,
    count(case_id) FILTER (closed_on IS DISTINCT FROM dt) AS open_cases
FROM (SELECT office_id, dt FROM offices, reporting_days) AS grid
LEFT JOIN plausible_cases AS cases
    ON cases.office_id = grid.office_id
    AND dt BETWEEN opened_on AND coalesce(closed_on, DATE '9999-12-31')
GROUP BY ALL
