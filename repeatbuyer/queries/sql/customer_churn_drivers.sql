WITH latest_terms AS (
    SELECT unnest(terms, recursive := true)
    FROM (SELECT terms FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)
), contributions AS (
    SELECT customer_id, feature, CAST(value AS DOUBLE) AS feature_value,
           sum(coefficient * (value - center) / if(spread = 0, 1, spread)) AS contribution
    FROM (
        SELECT customer_id, feature, value
        FROM churn_features UNPIVOT (value FOR feature IN (
            frequency, monetary, avg_order_value, unique_products, customer_age_days, f_score,
            m_score
        ))
    )
    JOIN latest_terms USING (feature)
    WHERE center IS NOT NULL AND spread IS NOT NULL AND coefficient IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, feature, feature_value, contribution,
       row_number() OVER (PARTITION BY customer_id ORDER BY contribution DESC, feature)
           AS driver_rank,
       churn_probability
FROM contributions
JOIN score_customers USING (customer_id)
