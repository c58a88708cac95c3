SELECT * EXCLUDE (loaded_at)
FROM invoice_lines
ANTI JOIN winning_revisions USING (invoice_no)
UNION ALL
SELECT invoice_no, line.stock_code, line.description, line.quantity, invoice_date, line.unit_price,
       customer_id, country
FROM (SELECT *, unnest(new_lines) AS line FROM winning_revisions WHERE change_type = 'replace')
