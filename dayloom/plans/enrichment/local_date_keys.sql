WITH zones AS MATERIALIZED (
    SELECT office_id, time_zone
    FROM offices
    WHERE time_zone IN (
        SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%'
    )
)
SELECT
    visit_id,
    office_id,
    timezone(time_zone, timezone('UTC', arrived_at + INTERVAL 8 HOURS)) AS local_time,
    strftime(local_time, '%Y%m%d')::INT AS local_date_key,
    (local_time::DATE - arrived_at::DATE)::INT AS day_shift
FROM visits
LEFT JOIN zones USING (office_id)
