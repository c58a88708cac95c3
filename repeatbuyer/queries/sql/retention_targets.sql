WITH targets AS (
    SELECT customer_id, segment, monetary, churn_probability,
           monetary * churn_probability AS value_at_risk
    FROM score_customers
    JOIN rfm_segments USING (customer_id)
    WHERE m_score = 4 AND churn_predicted = 1
)
SELECT customer_id, row_number() OVER ranking AS priority, segment, monetary, churn_probability,
       value_at_risk,
       sum(value_at_risk) OVER ranking / nullif(sum(value_at_risk) OVER (), 0) AS cumulative_share
FROM targets
WINDOW ranking AS (ORDER BY value_at_risk DESC, customer_id)
