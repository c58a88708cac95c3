WITH RECURSIVE observed AS (
    SELECT from_segment, to_segment,
           sum(customers) / sum(sum(customers)) OVER (PARTITION BY from_segment) AS chance
    FROM segment_migration
    GROUP BY from_segment, to_segment
), chances AS (
    SELECT * FROM observed
    UNION ALL
    SELECT DISTINCT segment, segment, if(segment IN (SELECT from_segment FROM observed), 0, 1)
    FROM segment_rules
), projection AS (
    SELECT DISTINCT CAST(0 AS BIGINT) AS months_ahead, r.segment,
           CAST(coalesce(customers, 0) AS DOUBLE) AS expected_customers
    FROM segment_rules r
    LEFT JOIN segment_trends t ON t.segment = r.segment AND as_of_date = DATE '2011-11-30'
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_customers * chance)
    FROM projection
    JOIN chances ON segment = from_segment
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM projection
