WITH centred AS (
    SELECT *, spent - avg(spent) OVER arm AS excess,
           spent_before - avg(spent_before) OVER arm AS excess_before
    FROM member_outcomes
    WINDOW arm AS (PARTITION BY campaign_id, treated)
), adjusted AS (
    SELECT *, coalesce(sum(excess * excess_before) OVER campaign
                       / nullif(sum(excess_before * excess_before) OVER campaign, 0), 0) AS slope,
           spent - slope * spent_before AS rest
    FROM centred
    WINDOW campaign AS (PARTITION BY campaign_id)
)
SELECT campaign_id,
       avg(spent_before) FILTER (treated) - avg(spent_before) FILTER (NOT treated) AS head_start,
       min(slope) AS carry_over,
       avg(rest) FILTER (treated) - avg(rest) FILTER (NOT treated) AS revenue_uplift,
       sqrt(var_samp(rest) FILTER (treated) / count(*) FILTER (treated)
            + var_samp(rest) FILTER (NOT treated) / count(*) FILTER (NOT treated)) AS standard_error
FROM adjusted
GROUP BY campaign_id
