-- Receivables postings of credit and debit memos with side and signed amount.
SELECT subpost, sequence, company, entity, upper(rtrim(document_type)) AS document_type, document_id,
       account,
       CASE WHEN debit IS NOT NULL AND debit <> 0 THEN 'debit' ELSE 'credit' END AS amount_side,
       CASE WHEN debit IS NOT NULL AND debit <> 0 THEN debit ELSE credit END AS amount
FROM gl_posting
WHERE upper(rtrim(source)) = 'AR' AND upper(rtrim(document_type)) IN ('C', 'D')
