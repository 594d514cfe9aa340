-- Cases opened in the stored calendar that did not close before they opened.
SELECT *, opened_at::DATE AS opened_on, closed_at::DATE AS closed_on
FROM service_cases
WHERE year(opened_at) BETWEEN 2005 AND 2034 AND (closed_at IS NULL OR closed_at >= opened_at)
