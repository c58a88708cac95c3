WITH active AS (
    SELECT DISTINCT customer_id, order_month, period_number
    FROM cohort_lines
    WHERE invoice_date IS NOT NULL
), flows AS (
    SELECT coalesce(this.order_month, last.order_month + INTERVAL 1 MONTH) AS order_month,
           CASE WHEN this.customer_id IS NULL THEN 'lost'
                WHEN last.customer_id IS NOT NULL THEN 'retained'
                WHEN this.period_number = 0 THEN 'new'
                ELSE 'reactivated' END AS flow
    FROM active this
    FULL JOIN active last
      ON this.customer_id = last.customer_id
     AND this.order_month = last.order_month + INTERVAL 1 MONTH
), calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))
               AS order_month
    FROM active
)
SELECT order_month, count(*) FILTER (flow <> 'lost') AS active_customers,
       count(*) FILTER (flow = 'new') AS new_customers,
       count(*) FILTER (flow = 'retained') AS retained_customers,
       count(*) FILTER (flow = 'reactivated') AS reactivated_customers,
       count(*) FILTER (flow = 'lost') AS lost_customers
FROM calendar
LEFT JOIN flows USING (order_month)
GROUP BY ALL
