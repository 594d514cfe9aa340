-- uses: date_spine, valid_requests, rule_set_holidays
SELECT calendar_id, dt, rule_id, holiday_name, is_substitute
FROM date_spine
JOIN valid_requests USING (calendar_id)
JOIN rule_set_holidays USING (rule_set_id, dt)
