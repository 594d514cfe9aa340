-- uses: unique_visits, reporting_days
SELECT
    coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
    day_class,
    hour(arrived_at)::INT AS hour_of_day,
    count(*) AS visit_count,
    day_count,
    count(*) / day_count AS visits_per_day
FROM unique_visits
JOIN reporting_days USING (dt)
JOIN (SELECT day_class, count(*)::INT AS day_count FROM reporting_days GROUP BY ALL)
    USING (day_class)
GROUP BY 1, day_class, hour_of_day, day_count
