-- Every clean line with its customer's cohort and the months since then.
SELECT *, 12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month)
              AS period_number
FROM (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM clean_lines)
