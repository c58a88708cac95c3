-- The mean lifetime within the horizon is the sum, over its days, of the chance to outlive the day.
WITH daily AS (
    SELECT days.segment, day, coalesce(min(survival), 1) AS alive
    FROM (SELECT DISTINCT segment, unnest(range(365)) AS day FROM survival_by_segment) days
    LEFT JOIN survival_by_segment curve ON curve.segment = days.segment AND duration_days <= day
    GROUP BY ALL
)
SELECT segment, max(at_risk) AS customers, CAST(sum(churned) AS BIGINT) AS churned,
       min(duration_days) FILTER (survival <= 0.5 + 1e-12) AS median_lifetime_days,
       (SELECT sum(alive) FROM daily WHERE daily.segment = curve.segment) AS mean_lifetime_days
FROM survival_by_segment curve
GROUP BY segment
