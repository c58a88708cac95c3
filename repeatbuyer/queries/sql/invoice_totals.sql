SELECT customer_id, invoice_no, min(invoice_date) AS order_date, count(*) AS line_count,
       count(DISTINCT stock_code) AS products, CAST(sum(quantity) AS BIGINT) AS units,
       sum(revenue) AS order_value
FROM clean_lines
GROUP BY ALL
