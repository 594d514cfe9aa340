-- uses: date_spine
SELECT
    calendar_id,
    date_key,
    edit_id,
    is_holiday,
    holiday_name,
    week_type,
    count(*) OVER one_day AS edit_count
FROM calendar_edits
JOIN (SELECT calendar_id, strftime(dt, '%Y%m%d')::INT AS date_key FROM date_spine)
    USING (calendar_id, date_key)
WHERE is_holiday IS NOT NULL
    AND coalesce(length(holiday_name), 0) <= 64
    AND coalesce(length(week_type), 0) <= 255
WINDOW one_day AS (PARTITION BY calendar_id, date_key)
QUALIFY row_number() OVER (one_day ORDER BY edited_at DESC, edit_id DESC) = 1
