WITH early AS (
    SELECT customer_id, order_month, min(order_month) OVER (PARTITION BY customer_id)
               AS cohort_month
    FROM clean_lines
    WHERE invoice_date IS NOT NULL AND loaded_at < TIMESTAMP '2011-12-10'
), published AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month) AS period_number,
           count(DISTINCT customer_id) AS active,
           max(count(DISTINCT customer_id)) OVER (PARTITION BY cohort_month) AS members
    FROM early
    GROUP BY cohort_month, order_month
)
SELECT cohort_month, period_number,
       CASE WHEN active IS NULL THEN 'insert'
            WHEN active_customers IS NULL THEN 'delete'
            WHEN active = active_customers AND members = cohort_size THEN 'unchanged'
            ELSE 'update' END AS change_kind,
       members AS old_cohort_size, cohort_size AS new_cohort_size,
       active AS old_active_customers, active_customers AS new_active_customers,
       floor(100e0 * active / members * 100 + 0.5) / 100 AS old_retention_rate,
       retention_rate AS new_retention_rate
FROM published
FULL JOIN fct_cohort_retention USING (cohort_month, period_number)
