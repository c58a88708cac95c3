SELECT customer_id, segment, cohort_month, recency_days, frequency, monetary, rfm_score, is_churned,
       churn_probability, churn_predicted, campaign_response, order_uplift, revenue_uplift
FROM rfm_segments
LEFT JOIN score_customers USING (customer_id)
LEFT JOIN fct_campaign_uplift USING (customer_id)
