-- Every customer's segment at each month end, from the lines dated by then.
WITH month_ends AS (
    SELECT last_day(DATE '2010-12-01' + to_months(CAST(n AS INT))) AS as_of_date
    FROM range(12) months(n)
), metrics AS (
    SELECT as_of_date, customer_id, max(sale_date) AS last_sale,
           count(DISTINCT invoice_no) AS frequency,
           floor(CAST(sum(exact_revenue) AS DOUBLE) * 100 + 0.5) / 100 AS monetary
    FROM clean_lines
    JOIN month_ends ON sale_date <= as_of_date
    GROUP BY ALL
), scored AS (
    SELECT *, frequency > 2 AS has_many_orders,
           ntile(4) OVER (PARTITION BY as_of_date ORDER BY last_sale, customer_id) AS r_score,
           ntile(4) OVER (PARTITION BY as_of_date ORDER BY frequency, customer_id) AS f_score,
           ntile(4) OVER (PARTITION BY as_of_date ORDER BY monetary, customer_id) AS m_score
    FROM metrics
)
SELECT as_of_date, customer_id, monetary, segment,
       lag(segment, 1, 'Not Yet Acquired') OVER (PARTITION BY customer_id ORDER BY as_of_date)
           AS from_segment
FROM scored
JOIN segment_rules USING (r_score, f_score, m_score, has_many_orders)
