WITH classes AS (
    SELECT model_id, unnest(['Active', 'Churned']) AS class_name, unnest([0, 1]) AS class
    FROM saved_models
), counted AS (
    SELECT model_id, class_name, count(*) FILTER (churn_predicted = class) AS predicted,
           count(*) FILTER (CAST(churn_actual AS INT) = class) AS support,
           count(*) FILTER (churn_predicted = class AND CAST(churn_actual AS INT) = class) AS hits,
           coalesce(avg(CAST(churn_actual = (churn_predicted = 1) AS INT)), 0) AS accuracy
    FROM classes
    LEFT JOIN saved_model_scores USING (model_id)
    GROUP BY ALL
), scores AS (
    SELECT model_id, class_name, hits / greatest(predicted, 1) AS precision_score,
           hits / greatest(support, 1) AS recall_score,
           if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score, support,
           accuracy
    FROM counted
)
SELECT * FROM scores
UNION ALL
SELECT model_id, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
       CAST(sum(support) AS BIGINT), min(accuracy)
FROM scores
GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', sum(support * precision_score) / greatest(sum(support), 1),
       sum(support * recall_score) / greatest(sum(support), 1),
       sum(support * f1_score) / greatest(sum(support), 1), CAST(sum(support) AS BIGINT),
       min(accuracy)
FROM scores
GROUP BY model_id
