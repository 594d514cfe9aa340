SELECT (row_number() OVER (ORDER BY wait_seconds DESC, visit_id))::INT AS row_no, *
FROM (SELECT DISTINCT visit_id, office_id, arrived_at::DATE AS dt, wait_seconds FROM visits)
WHERE wait_seconds IS NOT NULL
QUALIFY row_no <= DATE '2035-01-01' - DATE '2005-01-01'
