-- For each return line without a memo, the credit memo line to which it probably belongs.
WITH h AS (SELECT company, branch, memo_id, bill_to_id, memo_date FROM memo_header WHERE rtrim(upper(memo_type)) = 'C'),
rh AS (SELECT DISTINCT company, branch, return_id, bill_to_id, returned_at FROM return_header),
offers AS (
  SELECT l.company, l.branch, l.product_id, l.memo_id, l.memo_line_no, l.order_line_ref, h.bill_to_id, h.memo_date
  FROM memo_line l JOIN h USING (company, branch, memo_id) WHERE rtrim(upper(l.memo_type)) = 'C'),
open AS (SELECT * FROM return_line WHERE memo_id IS NULL),
beside AS (
  SELECT o.company, o.branch, o.return_id, o.return_line_no, o.order_line_no, f.*, 'return' AS basis
  FROM open o JOIN offers f ON f.company = o.company AND f.branch = o.branch AND f.product_id = o.product_id
  WHERE EXISTS (SELECT 1 FROM return_line r WHERE r.company = o.company AND r.branch = o.branch
                AND r.return_id = o.return_id AND r.memo_id = f.memo_id)),
later AS (
  SELECT o.company, o.branch, o.return_id, o.return_line_no, o.order_line_no, f.*, 'customer' AS basis
  FROM open o JOIN rh ON rh.company = o.company AND rh.branch = o.branch AND rh.return_id = o.return_id
  JOIN offers f ON f.company = o.company AND f.branch = o.branch AND f.product_id = o.product_id
    AND f.bill_to_id = rh.bill_to_id AND f.memo_date >= rh.returned_at
  WHERE NOT EXISTS (SELECT 1 FROM beside b WHERE b.company = o.company AND b.branch = o.branch
                    AND b.return_id = o.return_id AND b.return_line_no = o.return_line_no)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company, branch, return_id, return_line_no
           ORDER BY coalesce(order_line_ref = order_line_no, false) DESC, memo_date NULLS LAST, memo_id, memo_line_no) AS place
  FROM (SELECT company, branch, return_id, return_line_no, order_line_no, order_line_ref, memo_date, memo_id, memo_line_no, basis FROM beside
        UNION ALL
        SELECT company, branch, return_id, return_line_no, order_line_no, order_line_ref, memo_date, memo_id, memo_line_no, basis FROM later)),
counts AS (
  SELECT company, branch, return_id, return_line_no, count(DISTINCT (memo_id, memo_line_no)) AS n FROM ranked GROUP BY ALL)
SELECT o.company, o.branch, o.return_id, o.return_line_no, o.credit, r.memo_id, r.memo_line_no, r.basis,
       coalesce(c.n, 0) AS candidate_count
FROM open o
LEFT JOIN ranked r ON r.place = 1 AND r.company = o.company AND r.branch = o.branch AND r.return_id = o.return_id
  AND r.return_line_no = o.return_line_no
LEFT JOIN counts c ON c.company = o.company AND c.branch = o.branch AND c.return_id = o.return_id
  AND c.return_line_no = o.return_line_no
