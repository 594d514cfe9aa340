-- uses: calendar_dimensions_by_spec, update_from_lookup
SELECT
    calendar_id,
    count(edit_id) AS days_edited,
    count(*) FILTER (edited.is_holiday > built.is_holiday) AS holidays_added,
    count(*) FILTER (edited.is_holiday < built.is_holiday) AS holidays_removed,
    count(nullif(built.holiday_name, edited.holiday_name)) FILTER (edited.is_holiday)
        AS holidays_renamed,
    count(*) FILTER (NOT is_weekend AND NOT edited.is_holiday)
        - count(*) FILTER (NOT is_weekend AND NOT built.is_holiday) AS business_day_change
FROM calendar_dimensions_by_spec AS built
JOIN update_from_lookup AS edited USING (calendar_id, date_key)
GROUP BY calendar_id
HAVING days_edited > 0
