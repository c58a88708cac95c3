SELECT segment, count(DISTINCT customer_id) AS repeat_customers, count(*) AS gap_count,
       avg(gap) AS mean_gap_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap_days,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_gap_days
FROM purchase_days
JOIN rfm_segments USING (customer_id)
WHERE gap IS NOT NULL
GROUP BY segment
