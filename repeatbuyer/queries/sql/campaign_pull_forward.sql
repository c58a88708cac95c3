WITH weeks AS (
    SELECT campaign_response, CAST(floor((sale_date - DATE '2011-11-01') / 7) AS BIGINT)
               AS week_offset,
           count(DISTINCT customer_id) AS buyers,
           count(DISTINCT (customer_id, invoice_no)) AS order_count, sum(revenue) AS revenue
    FROM clean_lines
    JOIN fct_campaign_uplift USING (customer_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT weeks.*, revenue / customers AS revenue_per_member,
       sum(revenue) OVER (PARTITION BY campaign_response ORDER BY week_offset) AS cumulative_revenue
FROM weeks
JOIN campaign_summary USING (campaign_response)
