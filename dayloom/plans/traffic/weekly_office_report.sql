-- uses: unique_visits, standard_calendar
WITH weeks AS (
    SELECT
        office_id,
        week_start,
        week_label,
        count(*) AS visit_count,
        avg(wait_seconds) FILTER (wait_seconds >= 0) AS mean_wait
    FROM unique_visits
    JOIN standard_calendar USING (dt)
    WHERE office_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    office_id,
    week_start,
    week_label,
    (
        SELECT count(*)
        FROM standard_calendar
        WHERE week_start = this.week_start AND is_business_day
    )::INT AS business_days,
    visit_count,
    mean_wait,
    visit_count - (
        SELECT coalesce(max(visit_count), 0)
        FROM weeks
        WHERE office_id = this.office_id AND week_start = this.week_start - 7
    ) AS visit_change,
    (
        SELECT 1 + count(*)
        FROM weeks
        WHERE week_start = this.week_start AND visit_count > this.visit_count
    )::INT AS office_rank
FROM weeks AS this
