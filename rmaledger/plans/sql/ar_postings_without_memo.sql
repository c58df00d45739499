-- Receivables memo postings whose memo header does not exist.
SELECT g.subpost, g.sequence, g.company, g.entity,
       rtrim(upper(g.document_type)) AS document_type, g.document_id
FROM gl_posting g
WHERE rtrim(upper(g.source)) = 'AR' AND rtrim(upper(g.document_type)) IN ('C', 'D')
  AND NOT EXISTS (
    SELECT 1 FROM memo_header h
    WHERE h.company = g.company AND h.branch = g.entity
      AND rtrim(upper(h.memo_type)) = rtrim(upper(g.document_type))
      AND h.memo_id = g.document_id)
