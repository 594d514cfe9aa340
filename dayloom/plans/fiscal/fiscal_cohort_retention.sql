-- uses: unique_visits, standard_calendar
WITH
    known AS (
        SELECT person_id, dt
        FROM unique_visits
        WHERE person_id IS NOT NULL AND year(dt) BETWEEN 2005 AND 2034
    ),
    persons AS (
        SELECT
            person_id,
            dt AS first_day,
            fiscal_quarter_label AS cohort_label,
            count(*) OVER (PARTITION BY fiscal_quarter_label) AS cohort_size
        FROM (SELECT person_id, min(dt) AS dt FROM known GROUP BY ALL)
        JOIN standard_calendar USING (dt)
    )
SELECT
    cohort_label,
    date_diff('quarter', first_day, dt)::INT AS quarters_later,
    count(DISTINCT person_id) AS active_persons,
    cohort_size,
    active_persons / cohort_size AS retention
FROM known
JOIN persons USING (person_id)
GROUP BY cohort_label, quarters_later, cohort_size
