-- uses: plausible_cases, business_days
WITH
    openings AS (
        SELECT dt + TIME '08:30' AS opens, dt + TIME '16:30' AS closes FROM business_days
    ),
    overlapping AS (
        SELECT
            case_id,
            sum(date_diff('microsecond', greatest(opens, opened_at), least(closes, closed_at)))
                FILTER (opens IS NOT NULL) AS micros
        FROM plausible_cases
        LEFT JOIN openings ON opens < closed_at AND closes > opened_at
        WHERE year(closed_at) <= 2034
        GROUP BY ALL
    )
SELECT case_id, business_seconds
FROM service_cases
LEFT JOIN (
    SELECT case_id, (coalesce(micros, 0) // 1000000)::BIGINT AS business_seconds FROM overlapping
) USING (case_id)
