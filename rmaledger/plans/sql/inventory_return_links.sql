-- Stock-return inventory postings tied to the return lines they record.
WITH h AS (SELECT DISTINCT company, branch, return_id, bill_to_id FROM return_header)
SELECT CAST(g.subpost AS VARCHAR) || '-' || CAST(g.sequence AS VARCHAR) || '_'
         || CAST(rl.return_line_no AS VARCHAR) AS natural_id,
       g.subpost, g.sequence, rl.company, rl.branch, rl.return_id, rl.return_line_no, rl.product_id,
       CASE WHEN g.debit IS NOT NULL AND g.debit <> 0 THEN 'debit' ELSE 'credit' END AS amount_side,
       CASE WHEN g.debit IS NOT NULL AND g.debit <> 0 THEN g.debit ELSE g.credit END AS amount,
       CASE WHEN g.posted = 1 THEN 'Y' ELSE 'N' END AS posted_flag,
       s.customer_id AS billing_customer_id
FROM gl_posting g
JOIN return_line rl ON rl.company = g.origin_company AND rl.branch = g.origin_entity
  AND rl.return_id = g.origin_document AND rl.return_line_no = g.origin_line
LEFT JOIN h ON h.company = rl.company AND h.branch = rl.branch AND h.return_id = rl.return_id
LEFT JOIN customer_site s ON s.site_id = h.bill_to_id
WHERE rtrim(upper(g.source)) = 'IN' AND rtrim(upper(g.document_type)) = 'S'
