SELECT as_of_date, segment, count(*) AS customers,
       100e0 * count(*) / sum(count(*)) OVER (PARTITION BY as_of_date) AS share_pct,
       sum(monetary) AS total_monetary
FROM month_end_segments
GROUP BY as_of_date, segment
