SELECT *
FROM int_customers
JOIN (
    SELECT customer_id, CAST(date_trunc('month', min(loaded_at)) AS TIMESTAMP) AS first_batch,
           CAST(date_trunc('month', max(loaded_at)) AS TIMESTAMP) AS last_batch
    FROM clean_lines
    GROUP BY ALL
) USING (customer_id)
