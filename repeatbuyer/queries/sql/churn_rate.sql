SELECT count(*) AS customers, count(*) FILTER (label) AS churned,
       churned / nullif(customers, 0) AS churn_rate
FROM churn_features
