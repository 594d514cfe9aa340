-- Each dated visit once.
SELECT DISTINCT ON (visit_id) *, arrived_at::DATE AS dt
FROM visits
WHERE arrived_at IS NOT NULL
