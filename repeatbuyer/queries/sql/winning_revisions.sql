-- The latest valid revision of each invoice, with the number of valid ones that it has had.
SELECT *, count(DISTINCT revision_id) OVER (PARTITION BY invoice_no) AS revisions
FROM invoice_revisions
WHERE invoice_no IS NOT NULL AND change_type IN ('replace', 'void')
QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY revised_at DESC, revision_id DESC) = 1
