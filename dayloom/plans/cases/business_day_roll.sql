-- uses: business_days
SELECT
    permit_id,
    later.dt AS following_day,
    earlier.dt AS preceding_day,
    if(month(later.dt) = month(expiry), later.dt, earlier.dt) AS modified_following_day
FROM (SELECT *, if(year(valid_to) BETWEEN 2005 AND 2034, valid_to, NULL) AS expiry FROM permits)
ASOF LEFT JOIN business_days AS earlier ON expiry >= earlier.dt
ASOF LEFT JOIN business_days AS later ON expiry <= later.dt
