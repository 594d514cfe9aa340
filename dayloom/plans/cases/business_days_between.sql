-- uses: standard_calendar
WITH counted AS (
    SELECT
        case_id,
        sign(closed_on - opened_on) AS direction,
        count(dt) AS days,
        count(*) FILTER (is_weekend) AS weekends,
        count(*) FILTER (is_holiday AND NOT is_weekend) AS holidays,
        count(*) FILTER (is_business_day) AS others
    FROM (SELECT *, opened_at::DATE AS opened_on, closed_at::DATE AS closed_on FROM service_cases)
    LEFT JOIN standard_calendar
        ON dt > least(opened_on, closed_on) AND dt <= greatest(opened_on, closed_on)
    WHERE year(opened_on) BETWEEN 2005 AND 2034 AND year(closed_on) BETWEEN 2005 AND 2034
    GROUP BY ALL
)
SELECT
    case_id,
    (direction * days)::INT AS calendar_days,
    (direction * weekends)::INT AS weekend_days,
    (direction * holidays)::INT AS weekday_holidays,
    (direction * others)::INT AS business_days
FROM service_cases
LEFT JOIN counted USING (case_id)
