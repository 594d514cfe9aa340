-- Gregorian Easter by the anonymous algorithm of 1876, as given in Meeus, Astronomical Algorithms.
SELECT year, make_date(year, n // 31, n % 31 + 1) AS easter
FROM (
    SELECT
        range::INT AS year,
        year % 19 AS a,
        year // 100 AS b,
        year % 100 AS c,
        (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
        (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
        h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS n
    FROM range(1, 10000)
)
