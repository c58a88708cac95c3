WITH judged AS (
    SELECT *, customer_id IS NOT NULL AS known, known AND NOT starts_with(invoice_no, 'C') AS sold,
           sold AND quantity > 0 AS counted, counted AND unit_price > 0 AS priced
    FROM invoice_lines
)
SELECT count(*) AS total_lines, count(*) FILTER (known) AS with_customer,
       count(*) FILTER (sold) AS not_cancelled, count(*) FILTER (counted) AS with_quantity,
       count(*) FILTER (priced) AS clean_lines,
       100e0 * count(*) FILTER (priced) / nullif(count(*), 0) AS clean_pct,
       count(DISTINCT customer_id) FILTER (priced) AS customers,
       count(DISTINCT invoice_no) FILTER (priced) AS invoices
FROM judged
