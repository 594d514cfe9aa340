-- uses: plausible_cases, business_days, standard_calendar, rule_set_holidays
WITH
    office_days AS (
        SELECT office_id, dt, row_number() OVER (PARTITION BY office_id ORDER BY dt) AS number
        FROM (SELECT * FROM offices, business_days WHERE year(dt) BETWEEN 2004 AND 2025)
        ANTI JOIN rule_set_holidays USING (rule_set_id, dt)
    ),
    judged AS (
        SELECT
            cases.office_id,
            opened_on,
            coalesce(due.dt, DATE '9999-12-31') AS due_on,
            closed_on <= DATE '2025-03-31' AS is_closed,
            CASE
                WHEN is_closed THEN if(closed_on <= due_on, 'met', 'missed')
                ELSE if(due_on >= DATE '2025-03-31', 'pending', 'missed')
            END AS outcome
        FROM plausible_cases AS cases
        ASOF JOIN office_days AS opened
            ON cases.office_id = opened.office_id AND opened_on >= opened.dt
        LEFT JOIN office_days AS due
            ON due.office_id = cases.office_id AND due.number = opened.number + target_days
        WHERE opened_on <= DATE '2025-03-31' AND target_days >= 1
    )
SELECT
    office_id,
    fiscal_quarter_label,
    count(*) FILTER (outcome = 'met') AS met_cases,
    count(*) FILTER (outcome = 'missed') AS missed_cases,
    count(*) FILTER (outcome = 'pending') AS pending_cases,
    met_cases / nullif(met_cases + missed_cases, 0) AS met_share
FROM judged
JOIN standard_calendar ON dt = opened_on
GROUP BY office_id, fiscal_quarter_label
