-- uses: business_days, standard_calendar
WITH RECURSIVE
    positions AS (
        SELECT dt, count(*) FILTER (is_business_day) OVER (ORDER BY dt) AS number
        FROM standard_calendar
        QUALIFY year BETWEEN 2005 AND 2034
    ),
    cases AS (
        SELECT
            case_id,
            target_days,
            if(year(opened_at) BETWEEN 2005 AND 2034, opened_at::DATE, NULL) AS opened_on,
            if(after_case_id IN (SELECT case_id FROM service_cases), after_case_id, NULL) AS parent
        FROM service_cases
    ),
    -- The roots follow one stand-in case that ended long ago.
    plan(case_id, root_case_id, depth, planned_start, planned_end) AS (
        SELECT NULL::BIGINT, NULL::BIGINT, -1, NULL::DATE, DATE '1900-01-01'
        UNION ALL
        SELECT case_id, root, depth, if(finish IS NULL, NULL, start), finish
        FROM (
            SELECT
                cases.case_id,
                coalesce(root_case_id, cases.case_id) AS root,
                depth + 1 AS depth,
                positions.dt AS start,
                if(target_days >= 1, due.dt, positions.dt) AS finish
            FROM plan
            JOIN cases ON parent IS NOT DISTINCT FROM plan.case_id
            LEFT JOIN positions ON positions.dt = CASE
                WHEN opened_on > planned_end THEN opened_on
                WHEN opened_on <= planned_end THEN planned_end
            END
            LEFT JOIN business_days AS due
                ON due.number = positions.number + target_days AND year(due.dt) <= 2034
        )
    )
SELECT case_id, depth IS NULL AS is_blocked, root_case_id, depth, planned_start, planned_end
FROM service_cases
LEFT JOIN plan USING (case_id)
