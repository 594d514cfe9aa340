-- uses: unique_visits, reporting_days
SELECT
    office_id,
    dt,
    is_business_day,
    count(visit_id) AS visit_count,
    coalesce(sum(fee), 0)::DECIMAL(20, 2) AS total_fee
FROM (SELECT office_id, dt, is_business_day FROM offices, reporting_days)
LEFT JOIN unique_visits USING (office_id, dt)
GROUP BY ALL
