WITH valued AS (
    SELECT *, avg_order_value * frequency * (1 - churn_probability) AS value_score
    FROM score_customers
    JOIN rfm_segments USING (customer_id)
)
SELECT segment, count(*) AS customers, avg(churn_probability) AS avg_churn_probability,
       avg(avg_order_value) AS avg_order_value, avg(value_score) AS avg_value_score,
       sum(value_score) AS total_value_score,
       sum(value_score) / nullif(sum(sum(value_score)) OVER (), 0) AS value_share
FROM valued
GROUP BY segment
