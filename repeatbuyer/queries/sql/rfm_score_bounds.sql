SELECT dimension, score, count(*) AS customers, min(reading) AS min_value,
       max(reading) AS max_value,
       avg(reading) AS mean_value
FROM (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS dimension,
           unnest([r_score, f_score, m_score]) AS score,
           unnest([recency_days, frequency, monetary]) AS reading
    FROM fct_rfm_scores
)
GROUP BY ALL
