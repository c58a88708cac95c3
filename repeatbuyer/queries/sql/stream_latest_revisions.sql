SELECT invoice_no, revision_id, revised_at, change_type, customer_id,
       coalesce(len(kept), 0) AS line_count,
       CAST(coalesce(list_sum([
           line.quantity * CAST(line.unit_price::VARCHAR AS DECIMAL(38, 12))
           FOR line IN kept
       ]), 0) AS DOUBLE) AS invoice_value,
       revisions
FROM (SELECT *, if(change_type = 'replace', new_lines, NULL) AS kept FROM winning_revisions)
