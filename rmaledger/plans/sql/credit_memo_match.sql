-- Each credit memo's amount beside its returned credit, allowances and postings.
WITH memos AS (
  SELECT company, branch, memo_id, max(memo_amount) AS memo_amount
  FROM memo_header WHERE rtrim(upper(memo_type)) = 'C' GROUP BY ALL),
returned AS (
  SELECT company, branch, memo_id, sum(credit) AS total FROM return_line GROUP BY ALL),
allowances AS (
  SELECT DISTINCT company, branch, memo_id, memo_line_no, amount
  FROM memo_adjustment WHERE rtrim(upper(memo_type)) = 'C' AND adjustment_type = 1),
adjusted AS (
  SELECT company, branch, memo_id, -sum(amount) AS total FROM allowances GROUP BY ALL),
posted AS (
  SELECT company, entity AS branch, document_id AS memo_id, sum(debit) AS debit, sum(credit) AS credit
  FROM gl_posting WHERE rtrim(upper(source)) = 'AR' AND rtrim(upper(document_type)) = 'C' GROUP BY ALL),
stock AS (
  SELECT r.company, r.branch, r.memo_id,
         sum(CASE WHEN g.debit IS NOT NULL AND g.debit <> 0 THEN g.debit ELSE g.credit END) AS total
  FROM gl_posting g
  JOIN return_line r ON r.company = g.origin_company AND r.branch = g.origin_entity
    AND r.return_id = g.origin_document AND r.return_line_no = g.origin_line
  WHERE rtrim(upper(g.source)) = 'IN' AND rtrim(upper(g.document_type)) = 'S'
  GROUP BY ALL)
SELECT m.company, m.branch, m.memo_id, m.memo_amount,
       coalesce(r.total, 0) AS returned_credit, coalesce(a.total, 0) AS adjustment_total,
       coalesce(p.debit, 0) AS posted_debit, coalesce(p.credit, 0) AS posted_credit,
       coalesce(s.total, 0) AS stock_amount,
       coalesce(p.debit, 0) - (coalesce(r.total, 0) + coalesce(a.total, 0)) AS difference
FROM memos m
LEFT JOIN returned r USING (company, branch, memo_id)
LEFT JOIN adjusted a USING (company, branch, memo_id)
LEFT JOIN posted p USING (company, branch, memo_id)
LEFT JOIN stock s USING (company, branch, memo_id)
