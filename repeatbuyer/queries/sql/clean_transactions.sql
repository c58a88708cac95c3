SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, revenue
FROM clean_lines
