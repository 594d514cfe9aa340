SELECT
    visit_id,
    office_id,
    dt,
    min(dt) OVER (PARTITION BY office_id, date_trunc('quarter', dt)) AS first_in_quarter,
    max(dt) OVER (PARTITION BY office_id, date_trunc('month', dt)) AS last_in_month,
    max(dt) OVER (PARTITION BY office_id, date_trunc('quarter', dt)) AS last_in_quarter,
    max(dt) OVER (PARTITION BY office_id, date_trunc('year', dt)) AS last_in_year
FROM (SELECT *, arrived_at::DATE AS dt FROM visits)
