SELECT min(invoice_date) FILTER (customer_id IS NOT NULL) AS first_date,
       max(invoice_date) FILTER (customer_id IS NOT NULL) AS last_date
FROM invoice_lines
