SELECT campaign_id, coalesce(arm, 'unassigned') AS arm, sale_date,
       count(DISTINCT customer_id) AS buyers, count(*) AS line_count, sum(revenue) AS revenue
FROM clean_lines
JOIN campaigns ON invoice_date BETWEEN post_start AND post_end
LEFT JOIN arm_members USING (campaign_id, customer_id)
GROUP BY 1, 2, 3
