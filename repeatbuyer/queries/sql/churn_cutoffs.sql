WITH judged AS (
    SELECT churn_actual, churn_probability, unnest(range(1, 20)) / 20 AS cutoff FROM score_customers
)
SELECT cutoff, count(*) FILTER (churn_probability > cutoff) AS flagged,
       count(*) FILTER (churn_probability > cutoff AND churn_actual) AS true_positives,
       true_positives / greatest(flagged, 1) AS precision_score,
       true_positives / greatest(count(*) FILTER (churn_actual), 1) AS recall_score,
       if(true_positives = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
FROM (SELECT step / 20 AS cutoff FROM range(1, 20) steps(step))
LEFT JOIN judged USING (cutoff)
GROUP BY cutoff
