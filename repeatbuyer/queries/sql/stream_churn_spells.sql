WITH numbered AS (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY sale_date) AS spell
    FROM purchase_days
)
SELECT customer_id, min(sale_date) AS spell_start, max(sale_date) AS spell_end,
       CAST(sum(line_count) AS BIGINT) AS line_count, sum(revenue) AS revenue,
       CASE WHEN spell < max(spell) OVER (PARTITION BY customer_id) THEN 'won_back'
            WHEN DATE '2011-12-09' - spell_end > 90 THEN 'churned'
            ELSE 'active' END AS outcome
FROM numbered
GROUP BY customer_id, spell
