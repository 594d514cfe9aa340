-- uses: standard_holidays
SELECT
    case_id,
    cases.dt,
    earlier.holiday_name AS previous_holiday,
    (cases.dt - earlier.dt)::INT AS days_since,
    later.holiday_name AS next_holiday,
    (later.dt - cases.dt)::INT AS days_until
FROM (SELECT case_id, opened_at::DATE AS dt FROM service_cases) AS cases
ASOF LEFT JOIN standard_holidays AS earlier ON cases.dt > earlier.dt
ASOF LEFT JOIN standard_holidays AS later ON cases.dt <= later.dt
