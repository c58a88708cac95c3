WITH limits AS (
    SELECT (SELECT list(top) FROM (SELECT max(frequency) AS top FROM past_snapshots
            WHERE as_of_date = DATE '2011-06-10' AND f_score < 4 GROUP BY f_score)) AS f_limits,
           (SELECT list(top) FROM (SELECT max(monetary) AS top FROM past_snapshots
            WHERE as_of_date = DATE '2011-06-10' AND m_score < 4 GROUP BY m_score)) AS m_limits
), readings AS (
    SELECT as_of_date = DATE '2011-09-09' AS is_later,
           unnest(['frequency', 'monetary', 'avg_order_value', 'unique_products',
                   'customer_age_days', 'f_score', 'm_score']) AS feature,
           unnest([frequency, monetary, avg_order_value, unique_products, customer_age_days,
                   1 + coalesce(len([top FOR top IN f_limits IF frequency > top]), 0),
                   1 + coalesce(len([top FOR top IN m_limits IF monetary > top]), 0)]) AS reading
    FROM (SELECT *, (SELECT f_limits FROM limits) AS f_limits,
                 (SELECT m_limits FROM limits) AS m_limits
          FROM past_snapshots)
), deciles AS (
    SELECT feature, min(reading) AS bottom, max(reading) AS top
    FROM (SELECT *, ntile(10) OVER (PARTITION BY feature ORDER BY reading) AS decile
          FROM readings WHERE NOT is_later)
    GROUP BY feature, decile
), shares AS (
    SELECT feature, count(*) FILTER (NOT is_later) + 0.5e0 AS earlier,
           count(*) FILTER (is_later) + 0.5e0 AS later,
           earlier / sum(earlier) OVER (PARTITION BY feature) AS was,
           later / sum(later) OVER (PARTITION BY feature) AS now
    FROM readings
    LEFT JOIN (SELECT feature, min(bottom) AS bottom, list(top) AS tops
               FROM deciles GROUP BY feature) USING (feature)
    GROUP BY feature, reading < bottom, len([top FOR top IN tops IF reading > top])
), indices AS (
    SELECT feature, sum((now - was) * ln(now / was)) AS stability_index FROM shares GROUP BY feature
)
SELECT feature, avg(reading) FILTER (NOT is_later) AS earlier_mean,
       avg(reading) FILTER (is_later) AS later_mean, stability_index,
       stability_index > 0.25 AS has_drifted
FROM readings
JOIN indices USING (feature)
GROUP BY feature, stability_index
