WITH versions AS (
    SELECT 'old' AS version, * EXCLUDE (loaded_at) FROM invoice_lines
    UNION ALL
    SELECT 'new', * FROM merge_invoice_revisions
), metrics AS (
    SELECT version, customer_id, CAST(max(invoice_date) AS DATE) AS last_sale,
           count(DISTINCT invoice_no) AS frequency,
           floor(CAST(sum(CAST(quantity AS DECIMAL(19, 0)) * CAST(unit_price AS DECIMAL(18, 4)))
                      AS DOUBLE) * 100 + 0.5) / 100 AS monetary
    FROM versions
    WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')
      AND quantity > 0 AND unit_price > 0
    GROUP BY ALL
), scored AS (
    SELECT *, frequency > 2 AS has_many_orders,
           coalesce(DATE '2011-12-09' - last_sale > 90, false) AS is_churned,
           ntile(4) OVER (PARTITION BY version ORDER BY last_sale NULLS LAST, customer_id)
               AS r_score,
           ntile(4) OVER (PARTITION BY version ORDER BY frequency, customer_id) AS f_score,
           ntile(4) OVER (PARTITION BY version ORDER BY monetary, customer_id) AS m_score
    FROM metrics
), compared AS (
    SELECT customer_id, any_value(state) FILTER (version = 'old') AS was,
           any_value(state) FILTER (version = 'new') AS now
    FROM (
        SELECT *, struct_pack(frequency, monetary, is_churned, segment) AS state
        FROM scored
        JOIN segment_rules USING (r_score, f_score, m_score, has_many_orders)
    )
    GROUP BY ALL
)
SELECT customer_id, if(was IS NULL, 'insert', if(now IS NULL, 'delete', 'update')) AS change_kind,
       was.frequency AS old_frequency, now.frequency AS new_frequency,
       was.monetary AS old_monetary, now.monetary AS new_monetary,
       was.is_churned AS old_is_churned, now.is_churned AS new_is_churned,
       was.segment AS old_segment, now.segment AS new_segment
FROM compared
WHERE was IS DISTINCT FROM now
