-- The days that reports cover, each with its kind of day.
-- uses: standard_calendar
SELECT *, if(is_holiday, 'Holiday', day_name) AS day_class
FROM standard_calendar
WHERE dt BETWEEN DATE '2017-04-01' AND DATE '2025-03-31'
