-- The standard holidays of 1898 to 2101.
-- uses: easter_sundays
WITH
    years AS (SELECT * FROM easter_sundays WHERE year BETWEEN 1898 AND 2101),
    fixed AS (
        SELECT make_date(year, month, day) AS dt, name, from_saturday, from_sunday
        FROM years, (
            VALUES
                ('New Year''s Day', 1, 1, -1, 1),
                ('Canada Day', 7, 1, -1, 1),
                ('Remembrance Day', 11, 11, -1, 1),
                ('Christmas Day', 12, 25, -1, 2),
                ('Boxing Day', 12, 26, 2, 1)
        ) AS listed(name, month, day, from_saturday, from_sunday)
    ),
    mondays AS (
        SELECT date_trunc('week', make_date(year, month, latest_day))::DATE AS dt, name
        FROM years, LATERAL (
            VALUES
                ('BC Family Day', 2, if(year < 2019, 14, 21)),
                ('Victoria Day', 5, 24),
                ('British Columbia Day', 8, 7),
                ('Labour Day', 9, 7),
                ('Thanksgiving', 10, 14)
        ) AS listed(name, month, latest_day)
    )
SELECT dt, name AS holiday_name, 'statutory' AS kind, dt AS actual_date FROM fixed
UNION ALL
SELECT dt, name, 'statutory', dt FROM mondays
UNION ALL
SELECT dt + if(isodow(dt) = 6, from_saturday, from_sunday), name || '(in lieu)', 'substitute', dt
FROM fixed
WHERE isodow(dt) >= 6
UNION ALL
SELECT easter + days, name, 'easter', easter + days
FROM years, (
    VALUES ('Good Friday', -2), ('Easter Sunday', 0), ('Easter Monday', 1)
) AS listed(name, days)
