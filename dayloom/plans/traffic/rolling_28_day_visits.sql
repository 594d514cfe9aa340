-- uses: unique_visits
WITH
    daily AS (SELECT office_id, dt, count(*) AS visits FROM unique_visits GROUP BY ALL),
    echoes AS (SELECT *, unnest(range(0, 28) || range(364, 364 + 28))::INT AS age FROM daily)
SELECT
    office_id,
    dt + age AS dt,
    sum(if(age = 0, visits, 0))::BIGINT AS visit_count,
    sum(if(age < 7, visits, 0))::BIGINT AS visits_7d,
    sum(if(age < 28, visits, 0))::BIGINT AS visits_28d,
    sum(if(age >= 364, visits, 0))::BIGINT AS visits_28d_year_ago
FROM echoes
GROUP BY 1, 2
HAVING visit_count > 0
