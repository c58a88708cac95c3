SELECT 'rfm_segments' AS table_name, count(*) AS row_count,
       'customer_id,recency_days,frequency,monetary,r_score,f_score,m_score,rfm_score,cohort_month,'
           || 'first_purchase_date,last_purchase_date,avg_order_value,unique_products,'
           || 'customer_age_days,is_churned,segment' AS header,
       coalesce(sum(monetary), 0) AS check_total
FROM rfm_segments
UNION ALL
SELECT 'fct_cohort_retention', count(*),
       'cohort_month,cohort_label,period_number,cohort_size,active_customers,retention_rate',
       coalesce(sum(retention_rate), 0)
FROM fct_cohort_retention
UNION ALL
SELECT 'churn_predictions', count(*), 'customer_id,churn_probability,churn_predicted,churn_actual',
       coalesce(sum(churn_probability), 0)
FROM score_customers
UNION ALL
SELECT 'fct_campaign_uplift', count(*),
       'customer_id,pre_orders,pre_revenue,pre_avg_order,post_orders,post_revenue,post_avg_order,'
           || 'order_uplift,revenue_uplift,campaign_response',
       coalesce(sum(post_revenue), 0)
FROM fct_campaign_uplift
