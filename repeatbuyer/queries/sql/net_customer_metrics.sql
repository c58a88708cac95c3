SELECT customer_id, count(DISTINCT invoice_no) AS gross_orders,
       count(DISTINCT invoice_no) FILTER (net_units > 0) AS net_orders,
       sum(gross_revenue) AS gross_revenue, sum(net_revenue) AS net_revenue,
       DATE '2011-12-09' - CAST(max(purchase_date) FILTER (net_units > 0) AS DATE)
           AS net_recency_days,
       coalesce(net_recency_days > 90, false) AS net_is_churned
FROM net_cancellations
GROUP BY customer_id
