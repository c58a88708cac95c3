SELECT invoiceno AS invoice_no, stockcode AS stock_code, description, typed_quantity AS quantity,
       typed_date AS invoice_date, typed_price AS unit_price, typed_customer AS customer_id, country
FROM typed_export
