-- uses: business_days
SELECT case_id, opened_on, target_days, due.dt AS due_on
FROM (SELECT *, opened_at::DATE AS opened_on FROM service_cases)
ASOF LEFT JOIN business_days AS earlier ON opened_on > earlier.dt
ASOF LEFT JOIN business_days AS nearest ON opened_on <= nearest.dt
ASOF LEFT JOIN business_days AS later ON opened_on < later.dt
LEFT JOIN (SELECT * FROM business_days WHERE year(dt) BETWEEN 2005 AND 2034) AS due
    ON due.number = CASE
        WHEN year(opened_on) NOT BETWEEN 2005 AND 2034 THEN NULL
        WHEN target_days < 0 THEN earlier.number + target_days + 1
        WHEN target_days = 0 THEN nearest.number
        WHEN target_days > 0 THEN later.number + target_days - 1
    END
