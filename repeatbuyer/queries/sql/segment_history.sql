SELECT customer_id, as_of_date AS valid_from,
       lead(as_of_date) OVER (PARTITION BY customer_id ORDER BY as_of_date) AS valid_to, segment,
       valid_to IS NULL AS is_current
FROM month_end_segments
WHERE segment <> from_segment
