-- uses: standard_calendar, business_days
WITH lines AS (
    SELECT o_orderdate::DATE AS ordered_on, l_shipdate::DATE AS shipped_on
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    WHERE year(ordered_on) BETWEEN 1900 AND 2099 AND year(shipped_on) BETWEEN 1900 AND 2099
)
SELECT
    fiscal_quarter_label,
    count(*) AS line_count,
    count(*) FILTER (shipped_on < ordered_on) AS early_lines,
    avg(shipped.number - ordered.number) FILTER (shipped_on >= ordered_on) AS mean_business_days,
    (max(shipped.number - ordered.number) FILTER (shipped_on >= ordered_on))::INT
        AS max_business_days
FROM lines
JOIN standard_calendar AS days ON days.dt = ordered_on
ASOF JOIN business_days AS ordered ON ordered_on >= ordered.dt
ASOF JOIN business_days AS shipped ON shipped_on >= shipped.dt
GROUP BY ALL
