WITH completed AS (
    SELECT DISTINCT cohort_month, cohort_size,
           unnest(range(date_diff('month', cohort_month, DATE '2011-12-01'))) AS period_number
    FROM fct_cohort_retention
), cells AS (
    SELECT period_number, cohort_size, coalesce(active_customers, 0) AS active
    FROM completed
    LEFT JOIN fct_cohort_retention USING (cohort_month, cohort_size, period_number)
)
SELECT period_number, count(*) AS cohorts, CAST(sum(cohort_size) AS BIGINT) AS customers,
       CAST(sum(active) AS BIGINT) AS active_customers,
       100e0 * active_customers / customers AS pooled_rate,
       min(100e0 * active / cohort_size) AS min_rate, max(100e0 * active / cohort_size) AS max_rate
FROM cells
GROUP BY period_number
