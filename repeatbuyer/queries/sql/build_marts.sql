SELECT 'int_customers' AS table_name, CAST(1 AS BIGINT) AS step_number, count(*) AS row_count
FROM int_customers
UNION ALL SELECT 'int_cohort_orders', 2, count(*) FROM int_cohort_orders
UNION ALL SELECT 'fct_rfm_scores', 3, count(*) FROM fct_rfm_scores
UNION ALL SELECT 'fct_cohort_retention', 4, count(*) FROM fct_cohort_retention
UNION ALL SELECT 'fct_campaign_uplift', 5, count(*) FROM fct_campaign_uplift
UNION ALL SELECT 'rfm_segments', 6, count(*) FROM rfm_segments
