-- uses: standard_calendar
WITH
    quarters AS (
        SELECT
            permit_id,
            fee,
            fiscal_year,
            fiscal_quarter,
            least(valid_to, quarter_end) - greatest(valid_from, quarter_start) + 1 AS day_count
        FROM permits
        JOIN (
            SELECT DISTINCT fiscal_year, fiscal_quarter, quarter_start, quarter_end
            FROM standard_calendar
        ) ON quarter_start <= valid_to AND quarter_end >= valid_from
        WHERE fee IS NOT NULL
            AND year(valid_from) >= 2005 AND valid_from <= valid_to AND year(valid_to) <= 2034
    ),
    shares AS (
        SELECT
            *,
            abs(fee * 100)::BIGINT * sum(day_count) OVER so_far AS cent_days,
            sum(day_count) OVER (PARTITION BY permit_id) AS term
        FROM quarters
        WINDOW so_far AS (PARTITION BY permit_id ORDER BY fiscal_year, fiscal_quarter)
    ),
    rounded AS (
        SELECT
            *,
            sign(fee) * (cent_days // term + (2 * (cent_days % term) >= term)::INT)::BIGINT * 0.01
                AS earned
        FROM shares
    )
SELECT
    permit_id,
    fiscal_year,
    fiscal_quarter,
    day_count::INT AS day_count,
    (earned - lag(earned, 1, 0) OVER so_far)::DECIMAL(10, 2) AS earned_fee,
    (fee - earned)::DECIMAL(10, 2) AS deferred_fee
FROM rounded
WINDOW so_far AS (PARTITION BY permit_id ORDER BY fiscal_year, fiscal_quarter)
