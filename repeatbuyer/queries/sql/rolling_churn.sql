WITH calendar AS (
    SELECT DATE '2010-12-01' + CAST(n AS INT) AS as_of_date FROM range(374) days(n)
), standing AS (
    SELECT as_of_date, customer_id, as_of_date - max(sale_date) AS idle_days,
           bool_or(sale_date = as_of_date AND gap - 1 > 90) AS came_back
    FROM calendar
    LEFT JOIN purchase_days ON sale_date <= as_of_date
    GROUP BY as_of_date, customer_id
)
SELECT as_of_date, count(customer_id) AS customers, count(*) FILTER (idle_days > 90) AS churned,
       count(*) FILTER (idle_days = 91) AS newly_churned, count(*) FILTER (came_back) AS won_back,
       churned / nullif(customers, 0) AS churn_rate
FROM standing
GROUP BY as_of_date
