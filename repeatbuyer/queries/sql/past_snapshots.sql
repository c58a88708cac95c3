-- The customers with history on two past days, with their features then and their next 91 days.
WITH seen AS (
    SELECT *, sale_date <= as_of_date AS known
    FROM (SELECT *, unnest([DATE '2011-06-10', DATE '2011-09-09']) AS as_of_date FROM clean_lines)
    WHERE sale_date <= as_of_date + 91
), metrics AS (
    SELECT as_of_date, customer_id, as_of_date - max(sale_date) FILTER (known) AS recency_days,
           count(DISTINCT invoice_no) FILTER (known) AS frequency,
           CAST(sum(exact_revenue) FILTER (known) AS DOUBLE) AS spend,
           floor(spend * 100 + 0.5) / 100 AS monetary,
           floor(spend / count(*) FILTER (known) * 100 + 0.5) / 100 AS avg_order_value,
           count(DISTINCT stock_code) FILTER (known) AS unique_products,
           as_of_date - min(sale_date) AS customer_age_days,
           bool_and(known) AS label, coalesce(sum(revenue) FILTER (NOT known), 0) AS future_spend
    FROM seen
    GROUP BY as_of_date, customer_id
    HAVING bool_or(known)
)
SELECT * EXCLUDE (spend),
       ntile(4) OVER (PARTITION BY as_of_date ORDER BY -recency_days, customer_id) AS r_score,
       ntile(4) OVER (PARTITION BY as_of_date ORDER BY frequency, customer_id) AS f_score,
       ntile(4) OVER (PARTITION BY as_of_date ORDER BY monetary, customer_id) AS m_score
FROM metrics
QUALIFY customer_age_days > 0
