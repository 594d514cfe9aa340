-- uses: unique_visits, standard_calendar
SELECT
    office_id,
    week_start,
    count(*) AS visit_count,
    count(*) FILTER (is_holiday) AS holiday_visits,
    count(*) FILTER (loaded_at::DATE > week_end) AS late_visits,
    coalesce(sum(fee), 0)::DECIMAL(20, 2) AS total_fee
FROM unique_visits
JOIN standard_calendar USING (dt)
GROUP BY ALL
