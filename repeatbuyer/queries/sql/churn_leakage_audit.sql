WITH readings AS (
    SELECT label,
           unnest(['recency_days', 'frequency', 'monetary', 'avg_order_value', 'unique_products',
                   'customer_age_days', 'r_score', 'f_score', 'm_score', 'rfm_score']) AS feature,
           unnest([recency_days, frequency, monetary, avg_order_value, unique_products,
                   customer_age_days, r_score, f_score, m_score, rfm_score]) AS reading
    FROM churn_features
), ranked AS (
    SELECT feature, label,
           rank() OVER (PARTITION BY feature ORDER BY reading)
               + (count(*) OVER (PARTITION BY feature, reading) - 1) / 2 AS mean_rank
    FROM readings
)
SELECT feature,
       (avg(mean_rank) FILTER (label) - (count(*) FILTER (label) + 1) / 2)
           / nullif(count(*) FILTER (NOT label), 0) AS roc_auc,
       greatest(roc_auc, 1 - roc_auc) AS separation, separation >= 0.95 AS leaks,
       feature NOT IN ('recency_days', 'r_score', 'rfm_score') AS is_model_input
FROM ranked
GROUP BY feature
