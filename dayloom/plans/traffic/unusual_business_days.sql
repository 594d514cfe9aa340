-- uses: calendar_grid
SELECT
    office_id,
    dt,
    visit_count,
    median(visit_count) OVER recent AS usual_visits,
    if(visit_count > usual_visits, 'high', 'low') AS direction
FROM calendar_grid
WHERE is_business_day
WINDOW recent AS (
    PARTITION BY office_id, dayofweek(dt) ORDER BY dt ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 8
    AND (visit_count - usual_visits) ** 2 >= 9 * greatest(usual_visits, 1)
