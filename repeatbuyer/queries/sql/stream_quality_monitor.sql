SELECT CAST(loaded_at AS DATE) AS load_date, status, count(*) AS n,
       count(*) FILTER (loaded_at > invoice_date + INTERVAL 24 HOUR) AS late_lines,
       count(*) FILTER (invoice_date IS NULL) AS undated_lines
FROM line_statuses
GROUP BY ALL
