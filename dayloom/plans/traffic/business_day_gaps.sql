-- uses: unique_visits, business_days
WITH
    active AS (
        SELECT office_id, dt AS resumed, lag(dt) OVER (PARTITION BY office_id ORDER BY dt) AS paused
        FROM (SELECT DISTINCT office_id, dt FROM unique_visits JOIN business_days USING (dt))
        WHERE office_id IS NOT NULL AND year(dt) BETWEEN 2005 AND 2034
    )
SELECT office_id, min(dt) AS gap_start, max(dt) AS gap_end, count(*)::INT AS missing_days
FROM active
JOIN business_days ON dt > paused AND dt < resumed
GROUP BY office_id, paused
