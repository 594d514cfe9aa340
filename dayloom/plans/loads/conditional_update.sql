WITH ordered AS (
    SELECT
        permit_id,
        valid_from > valid_to AS reversed,
        if(reversed, valid_to, valid_from) AS first_day,
        if(reversed, valid_from, valid_to) AS final_day
    FROM permits
)
SELECT
    permit_id,
    first_day AS valid_from,
    nullif(final_day, DATE '9999-12-31') + [0, 0, 0, 0, 0, 2, 1][isodow(final_day)] AS valid_to,
    CASE
        WHEN final_day = DATE '9999-12-31' THEN 'open_ended'
        WHEN isodow(final_day) >= 6 THEN 'extended'
        WHEN reversed THEN 'swapped'
    END AS last_fix
FROM ordered
