WITH days AS (
    SELECT gap, sale_date = max(sale_date) OVER (PARTITION BY customer_id) AS is_last,
           DATE '2011-12-09' - sale_date AS idle_days
    FROM purchase_days
    WHERE sale_date <= DATE '2011-12-09'
), counted AS (
    SELECT threshold_days, (SELECT count(*) FROM days WHERE is_last) AS customers,
           (SELECT count(*) FROM days WHERE is_last AND idle_days > threshold_days) AS churned,
           (SELECT count(*) FROM days WHERE gap > threshold_days) AS comebacks
    FROM range(30, 91, 30) limits(threshold_days)
)
SELECT threshold_days, customers, churned, churned / nullif(customers, 0) AS churn_rate, comebacks,
       comebacks / nullif(comebacks + churned, 0) AS comeback_rate
FROM counted
