-- Stock-return postings joined to the return lines they record.
SELECT CAST(g.subpost AS VARCHAR) || '-' || CAST(g.sequence AS VARCHAR) || '_'
         || CAST(rl.return_line_no AS VARCHAR) AS natural_id,
       g.subpost, g.sequence, rl.company, rl.branch, rl.return_id, rl.return_line_no,
       CASE WHEN g.debit IS NOT NULL AND g.debit <> 0 THEN g.debit ELSE g.credit END AS amount
FROM gl_posting g
JOIN return_line rl ON rl.company = g.origin_company AND rl.branch = g.origin_entity
  AND rl.return_id = g.origin_document AND rl.return_line_no = g.origin_line
WHERE upper(rtrim(g.source)) = 'IN' AND upper(rtrim(g.document_type)) = 'S'
