WITH placed AS (
    SELECT customer_id, cohort_month, period_number,
           first_value(country)
               OVER (PARTITION BY customer_id ORDER BY invoice_date, country NULLS LAST) AS home
    FROM cohort_lines
    WHERE invoice_date IS NOT NULL
), sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY home, cohort_month) AS cohort_size
    FROM placed
)
SELECT home AS country, cohort_month, period_number, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       100e0 * active_customers / cohort_size AS retention_rate
FROM sized
GROUP BY home, cohort_month, period_number, cohort_size
