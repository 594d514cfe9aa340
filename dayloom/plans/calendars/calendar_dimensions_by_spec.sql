-- uses: date_spine, valid_requests, standard_calendar, holiday_rule_expansion
WITH own AS (
    SELECT
        calendar_id,
        dt,
        rule_set_id,
        holiday_name AS own_holiday,
        (month(dt) - fiscal_start_month + 12) % 12 AS months_in,
        year(dt + to_months((11 - months_in)::INT))::INT AS ends_in,
        time_bucket(to_days(period_length), dt, period_anchor) AS opens,
        opens + (period_length - 1) AS closes,
        day_number = 1 OR day(dt) = 1 OR dayofweek(dt) = 0 AS starts_week
    FROM date_spine
    JOIN valid_requests USING (calendar_id)
    LEFT JOIN holiday_rule_expansion USING (calendar_id, dt)
)
SELECT
    calendar_id,
    days.* EXCLUDE (is_business_day) REPLACE (
        if(rule_set_id IS NULL, is_holiday, own_holiday IS NOT NULL) AS is_holiday,
        if(rule_set_id IS NULL, holiday_name, own_holiday) AS holiday_name,
        ((count(*) OVER month_so_far + 6) // 7)::TINYINT AS weekday_occurrence,
        (count_if(starts_week) OVER month_so_far)::TINYINT AS week_of_month,
        max(dt) OVER (PARTITION BY calendar_id, month_end) AS month_end,
        min(dt) OVER (PARTITION BY calendar_id, quarter_start) AS quarter_start,
        max(dt) OVER (PARTITION BY calendar_id, quarter_end) AS quarter_end,
        max(dt) OVER (PARTITION BY calendar_id, year_end) AS year_end,
        ends_in AS fiscal_year,
        (months_in + 1)::TINYINT AS fiscal_month,
        (months_in // 3 + 1)::TINYINT AS fiscal_quarter,
        printf('FY%d-%02d QTR%d', ends_in - 1, ends_in % 100, months_in // 3 + 1)
            AS fiscal_quarter_label,
        printf(
            '%.3s %2d - %.3s %2d %d',
            monthname(opens), day(opens), monthname(closes), day(closes), year(closes)
        ) AS pay_period_label,
        closes AS pay_period_end,
        opens AS pay_period_start
    )
FROM standard_calendar AS days
JOIN own USING (dt)
WINDOW month_so_far AS (PARTITION BY calendar_id, month_start ORDER BY dt)
