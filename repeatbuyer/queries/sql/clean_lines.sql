-- The staged lines that are genuine purchases, with their revenue as a double and as a decimal.
SELECT *,
       quantity * unit_price AS revenue,
       CAST(quantity AS DECIMAL(19, 0)) * CAST(unit_price AS DECIMAL(18, 4)) AS exact_revenue,
       CAST(invoice_date AS DATE) AS sale_date,
       CAST(date_trunc('month', invoice_date) AS TIMESTAMP) AS order_month
FROM invoice_lines
WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') AND quantity > 0
  AND unit_price > 0
