SELECT campaign_response, count(*) AS customers, sum(pre_revenue) AS pre_revenue,
       sum(post_revenue) AS post_revenue, CAST(sum(order_uplift) AS BIGINT) AS total_order_uplift,
       sum(revenue_uplift) AS total_revenue_uplift, avg(revenue_uplift) AS avg_revenue_uplift
FROM fct_campaign_uplift
GROUP BY ALL
