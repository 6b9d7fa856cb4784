WITH months AS (
    SELECT *, make_date(year, month, 1) AS first_day FROM {{monthly_trends}} WHERE year IS NOT NULL
)
SELECT
    this.borough,
    this.year,
    this.month,
    this.total_inspections,
    this.fail_rate,
    this.total_inspections - coalesce(month_ago.total_inspections, 0) AS month_total_change,
    this.total_inspections - coalesce(year_ago.total_inspections, 0) AS year_total_change,
    (this.fail_rate - month_ago.fail_rate)::DECIMAL(5, 2) AS month_rate_change,
    (this.fail_rate - year_ago.fail_rate)::DECIMAL(5, 2) AS year_rate_change
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.borough = this.borough AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.borough = this.borough AND year_ago.first_day = this.first_day - INTERVAL 1 YEAR
