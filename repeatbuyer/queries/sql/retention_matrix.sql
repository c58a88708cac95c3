WITH grid AS (
    SELECT DISTINCT cohort_month, cohort_label, cohort_size,
           unnest(range((SELECT max(period_number) + 1 FROM fct_cohort_retention))) AS period_number
    FROM fct_cohort_retention
)
SELECT cohort_month, cohort_label, cohort_size,
       list(retention_rate ORDER BY period_number) AS retention_rates
FROM grid
LEFT JOIN fct_cohort_retention USING (cohort_month, cohort_label, cohort_size, period_number)
GROUP BY ALL
