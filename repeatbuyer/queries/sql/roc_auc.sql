WITH ranked AS (
    SELECT model_id, churn_actual,
           rank() OVER (PARTITION BY model_id ORDER BY churn_probability)
               + (count(*) OVER (PARTITION BY model_id, churn_probability) - 1) / 2 AS mean_rank
    FROM saved_model_scores
)
SELECT model_id, count(*) FILTER (churn_actual) AS churned,
       count(*) FILTER (NOT churn_actual) AS active,
       (avg(mean_rank) FILTER (churn_actual) - (churned + 1) / 2) / nullif(active, 0) AS roc_auc
FROM saved_models
LEFT JOIN ranked USING (model_id)
GROUP BY model_id
