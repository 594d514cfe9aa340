-- uses: standard_calendar
SELECT
    l_orderkey,
    l_linenumber,
    days.* EXCLUDE (is_business_day) REPLACE (coalesce(is_holiday, false) AS is_holiday)
FROM lineitem
LEFT JOIN standard_calendar AS days ON dt = l_shipdate::DATE AND year BETWEEN 1900 AND 2099
