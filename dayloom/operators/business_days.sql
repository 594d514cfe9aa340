-- The standard business days, numbered in order.
-- uses: standard_calendar
SELECT dt, row_number() OVER (ORDER BY dt) AS number
FROM standard_calendar
WHERE is_business_day
