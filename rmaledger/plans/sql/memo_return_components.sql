-- Connected sets of memos and returns that share return lines, by transitive closure.
WITH RECURSIVE e AS (
  SELECT DISTINCT company, branch, memo_id, return_id FROM return_line WHERE memo_id IS NOT NULL
), reach(company, branch, start_memo, memo_id) AS (
  SELECT DISTINCT company, branch, memo_id, memo_id FROM e
  UNION
  SELECT r.company, r.branch, r.start_memo, e2.memo_id
  FROM reach r
  JOIN e e1 ON e1.company = r.company AND e1.branch = r.branch AND e1.memo_id = r.memo_id
  JOIN e e2 ON e2.company = e1.company AND e2.branch = e1.branch AND e2.return_id = e1.return_id
), comp AS (
  SELECT company, branch, start_memo AS memo_id, min(memo_id) AS component_memo_id
  FROM reach GROUP BY company, branch, start_memo
), sizes AS (
  SELECT c.company, c.branch, c.component_memo_id,
         count(DISTINCT c.memo_id) AS memo_count, count(DISTINCT e.return_id) AS return_count
  FROM comp c JOIN e ON e.company = c.company AND e.branch = c.branch AND e.memo_id = c.memo_id
  GROUP BY c.company, c.branch, c.component_memo_id
)
SELECT c.company, c.branch, c.memo_id, c.component_memo_id, s.memo_count, s.return_count
FROM comp c JOIN sizes s USING (company, branch, component_memo_id)
