-- Value of stock-return inventory postings not yet posted, per company and entity.
SELECT company, entity, count(*) AS posting_count,
       sum(CASE WHEN debit IS NOT NULL AND debit <> 0 THEN debit ELSE credit END) AS amount_total
FROM gl_posting
WHERE rtrim(upper(source)) = 'IN' AND rtrim(upper(document_type)) = 'S'
  AND (posted IS NULL OR posted <> 1)
GROUP BY company, entity
