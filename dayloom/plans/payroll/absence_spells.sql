-- uses: leave_days, business_days
WITH
    days AS (
        SELECT
            leave_days.*,
            earlier.dt AS last_business_day,
            lag(leave_days.dt) OVER (PARTITION BY employee_id ORDER BY leave_days.dt) AS last_absent
        FROM leave_days
        ASOF JOIN business_days AS earlier ON leave_days.dt > earlier.dt
    ),
    numbered AS (
        SELECT
            *,
            count(*) FILTER (last_business_day > last_absent)
                OVER (PARTITION BY employee_id ORDER BY dt) AS spell
        FROM days
    )
SELECT
    employee_id,
    min(dt) AS first_date,
    max(dt) AS last_date,
    count(DISTINCT leave_id) AS leave_count,
    (count(DISTINCT dt) FILTER (is_business_day))::INT AS business_days
FROM numbered
GROUP BY employee_id, spell
