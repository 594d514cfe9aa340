-- uses: unique_visits, standard_holidays, standard_calendar, business_days
WITH
    daily AS (
        SELECT dt AS day, is_holiday, count(visit_id) AS visits
        FROM standard_calendar
        LEFT JOIN unique_visits USING (dt)
        GROUP BY ALL
    ),
    phases AS (
        SELECT
            holiday.dt AS holiday_date,
            holiday_name,
            unnest(['before', 'on', 'after']) AS phase,
            unnest([earlier.dt, holiday.dt, later.dt]) AS dt
        FROM standard_holidays AS holiday
        ASOF JOIN business_days AS earlier ON holiday.dt > earlier.dt
        ASOF JOIN business_days AS later ON holiday.dt < later.dt
        WHERE year(holiday.dt) BETWEEN 2005 AND 2034
    )
SELECT
    holiday_date,
    phase,
    holiday_name,
    dt,
    max(visits) FILTER (day = dt) AS visit_count,
    avg(visits) FILTER (day != dt AND NOT is_holiday) AS usual_visits,
    visit_count / usual_visits AS lift
FROM phases
JOIN daily ON day BETWEEN dt - 28 AND dt + 28 AND (day - dt) % 7 = 0
GROUP BY holiday_date, phase, holiday_name, dt
HAVING usual_visits > 0
