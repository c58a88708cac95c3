SELECT * EXCLUDE (loaded_at), count(*) AS copies,
       count(*) FILTER (loaded_at > first_loaded_at) AS resent_copies
FROM (
    SELECT *, min(loaded_at) OVER (
                  PARTITION BY invoice_no, stock_code, description, quantity, invoice_date,
                               unit_price, customer_id, country
              ) AS first_loaded_at
    FROM invoice_lines
)
GROUP BY ALL
