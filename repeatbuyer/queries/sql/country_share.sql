SELECT country, count(*) AS line_count, 100e0 * count(*) / sum(count(*)) OVER () AS line_pct,
       count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue,
       100 * sum(revenue) / sum(sum(revenue)) OVER () AS revenue_pct
FROM clean_lines
GROUP BY country
