-- The holiday that each rule set puts on each day.
-- uses: rule_dates
SELECT *
FROM rule_dates
QUALIFY row_number() OVER (
    PARTITION BY rule_set_id, dt
    ORDER BY
        rule_kind = 'easter' DESC, is_substitute DESC, if(is_substitute, rule_id, 0) DESC, rule_id
) = 1
