-- Every saved model's prediction for every customer with history.
WITH log_odds AS (
    SELECT model_id, customer_id, label,
           intercept + coalesce(list_sum([
               t.coefficient * (CASE t.feature
                   WHEN 'frequency' THEN frequency WHEN 'monetary' THEN monetary
                   WHEN 'avg_order_value' THEN avg_order_value
                   WHEN 'unique_products' THEN unique_products
                   WHEN 'customer_age_days' THEN customer_age_days
                   WHEN 'f_score' THEN f_score WHEN 'm_score' THEN m_score
               END - t.center) / if(t.spread = 0, 1, t.spread)
               FOR t IN terms
           ]), 0) AS z
    FROM churn_features, saved_models
)
SELECT model_id, customer_id, if(z < ln(1e-300), 0, 1 / (1 + exp(-z))) AS churn_probability,
       CAST(churn_probability > 0.5 AS BIGINT) AS churn_predicted, label AS churn_actual
FROM log_odds
