-- The highest revision of each time entry, unless it is void or has no date.
SELECT *
FROM (SELECT DISTINCT ON (entry_id) * FROM timesheets ORDER BY entry_id, revision DESC)
WHERE NOT is_void AND work_date IS NOT NULL
