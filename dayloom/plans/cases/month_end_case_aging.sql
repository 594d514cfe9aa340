-- uses: plausible_cases, reporting_days, business_days
WITH aged AS (
    SELECT
        office_id,
        snapshot_date,
        (SELECT count(*) FROM business_days WHERE dt > opened_on AND dt <= snapshot_date) AS age
    FROM plausible_cases
    JOIN (
        SELECT max(dt) AS snapshot_date
        FROM reporting_days
        WHERE is_business_day
        GROUP BY month_start
    ) ON opened_on <= snapshot_date AND coalesce(closed_on, DATE '9999-12-31') > snapshot_date
)
SELECT
    office_id,
    snapshot_date,
    CASE WHEN age > 60 THEN '61+' WHEN age > 20 THEN '21-60' WHEN age > 5 THEN '6-20' ELSE '0-5' END
        AS age_band,
    count(*) AS open_cases,
    max(age)::INT AS oldest_age
FROM aged
GROUP BY ALL
