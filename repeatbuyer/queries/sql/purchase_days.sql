-- Each day on which a customer bought, with the days since they last did.
SELECT customer_id, sale_date, count(*) AS line_count, sum(revenue) AS revenue,
       sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
FROM clean_lines
WHERE sale_date IS NOT NULL
GROUP BY customer_id, sale_date
