-- uses: rule_dates, holiday_rule_expansion
SELECT
    rule_id,
    rule_set_id,
    CASE
        WHEN first_date IS NOT NULL THEN 'ok'
        WHEN rule_kind NOT IN ('fixed', 'nth_weekday', 'weekday_from', 'easter') THEN 'unknown_kind'
        WHEN if(rule_kind = 'easter', easter_offset IS NOT NULL, rule_month BETWEEN 1 AND 12)
            AND (rule_kind IN ('easter', 'nth_weekday') OR rule_day BETWEEN 1 AND 31)
            AND (rule_kind IN ('easter', 'fixed') OR day_of_week BETWEEN 1 AND 7)
            AND (rule_kind != 'nth_weekday' OR abs(nth::BIGINT) BETWEEN 1 AND 5)
            THEN 'never_falls'
        ELSE 'bad_field'
    END AS status,
    first_date,
    last_date,
    calendar_count,
    holiday_count
FROM
    holiday_rules AS rules,
    LATERAL (
        SELECT min(dt) AS first_date, max(dt) AS last_date
        FROM rule_dates
        WHERE rule_id = rules.rule_id
    ),
    LATERAL (
        SELECT count(DISTINCT calendar_id) AS calendar_count, count(*) AS holiday_count
        FROM holiday_rule_expansion
        WHERE rule_id = rules.rule_id
    )
