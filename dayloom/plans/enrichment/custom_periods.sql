WITH cycles AS (
    SELECT
        entry_id,
        revision,
        work_date,
        if(period_length < 1, NULL, coalesce(period_length, 28)) AS days,
        coalesce(period_anchor, DATE '2004-12-26') AS anchor
    FROM timesheets
    LEFT JOIN employees USING (employee_id)
)
SELECT
    entry_id,
    revision,
    work_date,
    anchor + days * floor((work_date - anchor) / days)::INT AS period_start,
    period_start + (days - 1) AS period_end,
    anchor + days * trunc((work_date - anchor) / days)::INT AS truncated_start,
    truncated_start + (days - 1) AS truncated_end
FROM cycles
