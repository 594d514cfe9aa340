-- uses: unique_visits, standard_calendar
WITH
    months AS (
        SELECT office_id, fiscal_year, fiscal_month, count(*) AS visits
        FROM unique_visits
        JOIN standard_calendar USING (dt)
        GROUP BY ALL
    ),
    lengths AS (
        SELECT
            fiscal_year,
            fiscal_month,
            count_if(is_business_day)::INT AS business_days,
            lag(business_days) OVER (PARTITION BY fiscal_month ORDER BY fiscal_year)
                AS prior_business_days
        FROM standard_calendar
        GROUP BY fiscal_year, fiscal_month
    )
SELECT
    this.office_id,
    this.fiscal_year,
    this.fiscal_month,
    this.visits AS visit_count,
    coalesce(earlier.visits, 0) AS prior_visits,
    business_days,
    prior_business_days,
    this.visits / earlier.visits AS growth_ratio,
    (this.visits / business_days) / (earlier.visits / prior_business_days) AS adjusted_ratio
FROM months AS this
JOIN lengths USING (fiscal_year, fiscal_month)
LEFT JOIN months AS earlier
    ON earlier.office_id IS NOT DISTINCT FROM this.office_id
    AND earlier.fiscal_year = this.fiscal_year - 1
    AND earlier.fiscal_month = this.fiscal_month
