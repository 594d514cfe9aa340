-- uses: standard_calendar
WITH
    revisions AS (
        SELECT *, lead(submitted_at) OVER (PARTITION BY entry_id ORDER BY revision) AS replaced_at
        FROM (SELECT DISTINCT * FROM timesheets)
    ),
    postings AS (
        SELECT
            employee_id,
            work_date,
            unnest([submitted_at, replaced_at])::DATE AS booked_on,
            unnest([hours_worked, -hours_worked]) AS hours
        FROM revisions
        WHERE NOT is_void
    )
SELECT
    employee_id,
    worked.pay_period_start AS worked_period_start,
    booked.pay_period_start AS booked_period_start,
    sum(hours)::DECIMAL(18, 2) AS adjustment_hours
FROM postings
JOIN standard_calendar AS worked ON worked.dt = work_date
JOIN standard_calendar AS booked ON booked.dt = booked_on
WHERE booked_on > worked.pay_period_end
GROUP BY ALL
HAVING sum(hours) != 0
