-- uses: unique_visits, standard_holidays
SELECT
    dt,
    holiday_name,
    actual_date,
    (SELECT count(*) FROM unique_visits WHERE dt = holiday.dt) AS substitute_visits,
    (SELECT count(*) FROM unique_visits WHERE dt = holiday.actual_date) AS actual_visits
FROM standard_holidays AS holiday
WHERE kind = 'substitute' AND year(dt) BETWEEN 2005 AND 2034
