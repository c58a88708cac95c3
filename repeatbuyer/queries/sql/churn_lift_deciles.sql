WITH deciles AS (
    SELECT decile, count(*) AS customers, count(*) FILTER (churn_actual) AS churned,
           avg(churn_probability) AS mean_probability, churned / customers AS churn_rate
    FROM (
        SELECT *, ntile(10) OVER (ORDER BY churn_probability DESC, customer_id) AS decile
        FROM score_customers
    )
    GROUP BY decile
)
SELECT *, churn_rate * sum(customers) OVER () / nullif(sum(churned) OVER (), 0) AS lift,
       sum(churned) OVER (ORDER BY decile) / nullif(sum(churned) OVER (), 0) AS captured_share
FROM deciles
