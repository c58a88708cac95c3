SELECT as_of_date, from_segment, segment AS to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY as_of_date, from_segment) AS move_share
FROM month_end_segments
WHERE as_of_date > DATE '2010-12-31'
GROUP BY as_of_date, from_segment, segment
