-- Credit memos with tied return lines but no receivables posting.
SELECT DISTINCT h.company, h.branch, h.memo_id
FROM memo_header h
WHERE rtrim(upper(h.memo_type)) = 'C'
  AND EXISTS (SELECT 1 FROM return_line rl
              WHERE rl.company = h.company AND rl.branch = h.branch AND rl.memo_id = h.memo_id
                AND rl.memo_line_no IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM gl_posting g
                  WHERE rtrim(upper(g.source)) = 'AR' AND g.company = h.company AND g.entity = h.branch
                    AND rtrim(upper(g.document_type)) = 'C' AND g.document_id = h.memo_id)
