-- Purchases pile up and cancellations take from the top, so a purchase loses as many units as the
-- pile later falls below the level at which the purchase left it.
WITH movements AS (
    SELECT customer_id, invoice_no, stock_code, min(invoice_date) AS moment,
           CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS gross_revenue
    FROM clean_lines
    GROUP BY ALL
    UNION ALL
    SELECT customer_id, NULL, stock_code, invoice_date, quantity, NULL
    FROM invoice_lines
    WHERE starts_with(invoice_no, 'C') AND quantity < 0 AND invoice_date IS NOT NULL
      AND stock_code IS NOT NULL
), levels AS (
    SELECT *, sum(units) OVER pile AS level, row_number() OVER pile AS step
    FROM movements
    WINDOW pile AS (PARTITION BY customer_id, stock_code
                    ORDER BY moment NULLS LAST, invoice_no NULLS LAST ROWS UNBOUNDED PRECEDING)
), falls AS (
    SELECT *, level - min(level) OVER (PARTITION BY customer_id, stock_code ORDER BY step DESC)
               AS fall
    FROM levels
)
SELECT customer_id, invoice_no, stock_code, moment AS purchase_date, units AS gross_units,
       gross_revenue, CAST(least(fall, units) AS BIGINT) AS cancelled_units,
       units - cancelled_units AS net_units, gross_revenue * net_units / units AS net_revenue
FROM falls
WHERE units > 0
