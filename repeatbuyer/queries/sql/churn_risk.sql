SELECT customer_id, segment, monetary, frequency, churn_probability
FROM score_customers
JOIN rfm_segments USING (customer_id)
