SELECT
    case_id,
    opened - 2 AS minus_two_days,
    opened + 7 AS plus_week,
    (opened + INTERVAL 1 MONTH)::DATE AS plus_month,
    (opened - INTERVAL 1 MONTH)::DATE AS minus_month,
    (opened + INTERVAL 1 YEAR)::DATE AS plus_year,
    date_diff('day', opened, closed)::INT AS day_boundaries,
    date_diff('month', opened, closed)::INT AS month_boundaries,
    date_diff('year', opened, closed)::INT AS year_boundaries
FROM (SELECT case_id, opened_at::DATE AS opened, closed_at::DATE AS closed FROM service_cases)
