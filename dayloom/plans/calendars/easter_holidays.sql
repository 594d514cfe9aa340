-- uses: date_spine, standard_holidays
SELECT calendar_id, year, holiday_name, dt
FROM (SELECT DISTINCT calendar_id, year(dt)::INT AS year FROM date_spine)
JOIN standard_holidays ON year(dt) = year AND kind = 'easter'
