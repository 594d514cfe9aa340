-- uses: standard_calendar
SELECT
    fiscal_quarter_label,
    count(*) AS order_count,
    coalesce(sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 2))), 0)::DECIMAL(28, 2) AS revenue
FROM orders
LEFT JOIN standard_calendar ON dt = o_orderdate::DATE
GROUP BY ALL
