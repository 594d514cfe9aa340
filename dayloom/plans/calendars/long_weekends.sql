-- uses: calendar_dimensions_by_spec
WITH days AS (
    SELECT
        *,
        count_if(NOT is_weekend AND NOT is_holiday) OVER (PARTITION BY calendar_id ORDER BY dt)
            AS days_worked
    FROM calendar_dimensions_by_spec
)
SELECT
    calendar_id,
    min(dt) AS first_date,
    max(dt) AS last_date,
    count(*)::INT AS day_count,
    count_if(is_holiday)::INT AS holiday_count,
    first(holiday_name ORDER BY dt) FILTER (is_holiday) AS first_holiday
FROM days
WHERE is_weekend OR is_holiday
GROUP BY calendar_id, days_worked
HAVING count(*) >= 3
