-- What the members of fully dated campaigns bought in both windows, with zeros if nothing.
SELECT campaign_id, arm = 'treatment' AS treated, coalesce(pre_orders, 0) AS orders_before,
       coalesce(pre_revenue, 0) AS spent_before, coalesce(post_orders, 0) AS orders,
       coalesce(post_revenue, 0) AS spent
FROM arm_members
JOIN campaigns USING (campaign_id)
LEFT JOIN all_campaigns_uplift USING (campaign_id, customer_id)
WHERE pre_start IS NOT NULL AND pre_end IS NOT NULL AND post_start IS NOT NULL
  AND post_end IS NOT NULL
