-- The calendar requests that can be built, with their defaults and their last day.
WITH filled AS (
    SELECT
        calendar_id,
        rule_set_id,
        coalesce(start_date, DATE '2005-01-01') AS start_date,
        coalesce(num_years, 30) AS num_years,
        coalesce(fiscal_start_month, 4) AS fiscal_start_month,
        coalesce(period_length, 28) AS period_length,
        coalesce(period_anchor, DATE '2004-12-26') AS period_anchor
    FROM calendar_specs
)
SELECT *, (start_date + to_years(least(greatest(num_years, 0), 999)))::DATE - 1 AS end_date
FROM filled
WHERE num_years >= 1
    AND period_length >= 1
    AND fiscal_start_month BETWEEN 1 AND 12
    AND year(start_date) >= 1900
    AND year(end_date) <= 2099
