WITH placed AS (
    SELECT *, invoice_date BETWEEN pre_start AND pre_end AS early,
           invoice_date BETWEEN post_start AND post_end AS late
    FROM clean_lines
    JOIN campaigns ON invoice_date BETWEEN least(pre_start, post_start)
        AND greatest(pre_end, post_end)
    WHERE pre_start IS NOT NULL AND pre_end IS NOT NULL
      AND post_start IS NOT NULL AND post_end IS NOT NULL
), totals AS (
    SELECT campaign_id, customer_id,
           count(DISTINCT invoice_no) FILTER (early) AS pre_orders,
           count(DISTINCT invoice_no) FILTER (late) AS post_orders,
           CAST(sum(if(early, exact_revenue, 0)) AS DOUBLE) AS pre_spend,
           CAST(sum(if(late, exact_revenue, 0)) AS DOUBLE) AS post_spend,
           greatest(count(*) FILTER (early), 1) AS pre_lines,
           greatest(count(*) FILTER (late), 1) AS post_lines
    FROM placed
    WHERE early OR late
    GROUP BY ALL
)
SELECT campaign_id, customer_id,
       pre_orders, floor(pre_spend * 100 + 0.5) / 100 AS pre_revenue,
       floor(pre_spend / pre_lines * 100 + 0.5) / 100 AS pre_avg_order,
       post_orders, floor(post_spend * 100 + 0.5) / 100 AS post_revenue,
       floor(post_spend / post_lines * 100 + 0.5) / 100 AS post_avg_order,
       post_orders - pre_orders AS order_uplift, post_revenue - pre_revenue AS revenue_uplift,
       if(pre_orders = 0, 'new_post', if(post_orders = 0, 'lapsed_post', 'retained'))
           AS campaign_response
FROM totals
