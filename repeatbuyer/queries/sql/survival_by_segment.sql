WITH exits AS (
    SELECT segment, if(is_churned, customer_age_days - recency_days, customer_age_days)
               AS duration_days,
           count(*) FILTER (is_churned) AS churned, count(*) FILTER (NOT is_churned) AS censored
    FROM rfm_segments
    WHERE customer_age_days > 0
    GROUP BY ALL
), risks AS (
    SELECT segment, duration_days,
           CAST(sum(churned + censored) OVER (PARTITION BY segment ORDER BY duration_days DESC)
                AS BIGINT) AS at_risk,
           churned, censored
    FROM exits
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY duration_days)
           AS survival
FROM risks
