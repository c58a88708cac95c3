SELECT status, count(*) AS n,
       floor(100e0 * count(*) / sum(count(*)) OVER () * 10 + 0.5) / 10 AS pct
FROM line_statuses
GROUP BY status
