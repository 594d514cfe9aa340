-- Every date of 1900 to 2099 that each holiday rule gives, before clashes are settled.
-- uses: easter_sundays
WITH
    -- A shift of over 10,000 years leads from no date to any other.
    rules AS (
        SELECT * REPLACE (
            if(easter_offset BETWEEN -4e6 AND 4e6, easter_offset, NULL) AS easter_offset,
            if(sat_shift BETWEEN -4e6 AND 4e6, sat_shift, NULL) AS sat_shift,
            if(sun_shift BETWEEN -4e6 AND 4e6, sun_shift, NULL) AS sun_shift
        )
        FROM holiday_rules
    ),
    in_force AS (
        SELECT *
        FROM rules
        JOIN easter_sundays ON year BETWEEN coalesce(first_year, 1) AND coalesce(last_year, 9999)
        WHERE abs(year - 2000) <= 102
            + greatest(0, abs(easter_offset), abs(sat_shift), abs(sun_shift)) / 365
    ),
    month_days AS (
        SELECT *, make_date(year, month::INT, 1) + (number::INT - 1) AS day
        FROM in_force, range(1, 13) AS months(month), range(1, 32) AS numbers(number)
        WHERE month = rule_month AND day(day) = number
    ),
    dates AS (
        SELECT rule_id, day AS dt, false AS is_substitute
        FROM month_days
        WHERE rule_kind = 'fixed' AND number = rule_day
        UNION ALL
        SELECT rule_id, day + nullif(if(isodow(day) = 6, sat_shift, sun_shift), 0), true
        FROM month_days
        WHERE rule_kind = 'fixed' AND number = rule_day AND isodow(day) >= 6
        UNION ALL
        SELECT rule_id, day, false
        FROM month_days
        WHERE rule_kind = 'nth_weekday' AND dayofweek(day) + 1 = day_of_week
        QUALIFY nth IN (
            row_number() OVER (PARTITION BY rule_id, year ORDER BY day),
            -row_number() OVER (PARTITION BY rule_id, year ORDER BY day DESC)
        )
        UNION ALL
        SELECT rule_id, day + wait::INT, false
        FROM month_days, range(7) AS waits(wait)
        WHERE rule_kind = 'weekday_from' AND number = rule_day
            AND dayofweek(day + wait::INT) + 1 = day_of_week
        UNION ALL
        SELECT rule_id, easter + easter_offset, false
        FROM in_force
        WHERE rule_kind = 'easter'
    )
SELECT
    rule_set_id,
    rule_id,
    rule_kind,
    dt,
    holiday_name || if(is_substitute, '(in lieu)', '') AS holiday_name,
    is_substitute
FROM dates
JOIN holiday_rules USING (rule_id)
WHERE year(dt) BETWEEN 1900 AND 2099
