-- uses: calendar_dimensions_by_spec, stream_calendar_edits
SELECT calendar_id, date_key, is_holiday, holiday_name, week_type, edit_id
FROM stream_calendar_edits
UNION ALL
SELECT calendar_id, date_key, is_holiday, holiday_name, week_type, NULL
FROM calendar_dimensions_by_spec
ANTI JOIN stream_calendar_edits USING (calendar_id, date_key)
