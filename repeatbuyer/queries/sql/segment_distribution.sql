SELECT segment, count(*) AS customers, 100e0 * count(*) / sum(count(*)) OVER () AS share_pct,
       sum(monetary) AS total_monetary, avg(frequency) AS avg_frequency,
       avg(recency_days) AS avg_recency_days, count(*) FILTER (is_churned) AS churned
FROM rfm_segments
GROUP BY segment
