WITH checked AS (
    SELECT
        edit_id,
        date_key IS NULL AS date_key_not_null,
        is_holiday IS NULL AS is_holiday_not_null,
        date_key IS NOT NULL AND (
            date_key NOT BETWEEN 10000101 AND 99991231
            OR try_strptime(date_key::VARCHAR, '%Y%m%d') IS NULL
        ) AS date_key_is_date,
        date_key IS NOT NULL
            AND edit_id > min(edit_id) OVER (PARTITION BY calendar_id, date_key) AS primary_key,
        length(holiday_name) > 64 AS holiday_name_width,
        length(week_type) > 255 AS week_type_width
    FROM calendar_edits
    UNION ALL
    SELECT NULL, false, false, false, false, false, false
)
SELECT
    rule_name,
    count(*) FILTER (broken) AS violations,
    count(edit_id) AS rows_checked,
    min(edit_id) FILTER (broken) AS first_edit_id
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (edit_id))))
GROUP BY rule_name
