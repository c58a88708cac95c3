SELECT customer_id, recency_days, frequency, monetary, avg_order_value, unique_products,
       customer_age_days, r_score, f_score, m_score, rfm_score, recency_days > 90 AS label
FROM rfm_segments
WHERE first_purchase_date < TIMESTAMP '2011-12-09'
