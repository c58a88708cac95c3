SELECT segment, campaign_response, count(*) AS customers,
       count(*) FILTER (first_purchase_date >= TIMESTAMP '2011-11-01') AS first_time_buyers,
       CAST(sum(order_uplift) AS BIGINT) AS total_order_uplift,
       sum(revenue_uplift) AS total_revenue_uplift, avg(revenue_uplift) AS avg_revenue_uplift
FROM fct_campaign_uplift
JOIN rfm_segments USING (customer_id)
GROUP BY ALL
