WITH at_launch AS (
    SELECT campaign_id, member.customer_id, arm = 'treatment' AS treated,
           CAST(post_start - max(sale_date) AS DOUBLE) AS recency_days,
           CAST(count(DISTINCT invoice_no) AS DOUBLE) AS frequency,
           floor(CAST(coalesce(sum(exact_revenue), 0) AS DOUBLE) * 100 + 0.5) / 100 AS monetary
    FROM arm_members AS member
    JOIN campaigns USING (campaign_id)
    LEFT JOIN clean_lines AS line
        ON line.customer_id = member.customer_id AND sale_date < post_start
    WHERE pre_start IS NOT NULL AND pre_end IS NOT NULL AND post_start IS NOT NULL
      AND post_end IS NOT NULL
    GROUP BY campaign_id, member.customer_id, arm, post_start
)
SELECT campaign_id, feature,
       count(value) FILTER (treated) AS treatment_customers,
       count(value) FILTER (NOT treated) AS control_customers,
       avg(value) FILTER (treated) AS treatment_mean,
       avg(value) FILTER (NOT treated) AS control_mean,
       (treatment_mean - control_mean) / nullif(sqrt(
           (var_samp(value) FILTER (treated) + var_samp(value) FILTER (NOT treated)) / 2
       ), 0) AS standardised_difference
FROM at_launch UNPIVOT INCLUDE NULLS (value FOR feature IN (recency_days, frequency, monetary))
GROUP BY campaign_id, feature
