WITH cells AS (
    SELECT cohort_month, period_number, count(DISTINCT (customer_id, invoice_no)) AS order_count,
           sum(revenue) AS revenue
    FROM cohort_lines
    GROUP BY ALL
)
SELECT cohort_month, period_number, cohort_size, order_count, revenue,
       100 * revenue / first(revenue) OVER ageing AS revenue_retention_pct,
       sum(revenue) OVER ageing / cohort_size AS cumulative_value
FROM cells
JOIN fct_cohort_retention USING (cohort_month, period_number)
WINDOW ageing AS (PARTITION BY cohort_month ORDER BY period_number)
