-- Posting batches whose debits and credits differ.
SELECT subpost, count(*) AS row_count,
       sum(coalesce(debit, 0)) AS debit_total, sum(coalesce(credit, 0)) AS credit_total,
       sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS difference
FROM gl_posting
GROUP BY subpost
HAVING sum(coalesce(debit, 0)) <> sum(coalesce(credit, 0))
