-- uses: unique_visits
WITH placed AS (
    SELECT
        office_id,
        fee,
        date_trunc('month', dt) AS month_start,
        if(fiscal_start_month BETWEEN 1 AND 12, fiscal_start_month, 4) AS start_month,
        ((month(dt) - start_month + 12) % 12)::INT AS months_in
    FROM unique_visits
    LEFT JOIN offices USING (office_id)
)
SELECT
    office_id,
    year(month_start + to_months(11 - months_in))::INT AS fiscal_year,
    (months_in // 3 + 1)::TINYINT AS fiscal_quarter,
    (month_start - to_months(months_in % 3))::DATE AS fiscal_quarter_start,
    count(*) AS visit_count,
    coalesce(sum(fee), 0)::DECIMAL(20, 2) AS total_fee
FROM placed
GROUP BY ALL
