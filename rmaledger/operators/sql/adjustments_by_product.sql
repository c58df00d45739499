-- Per credit memo and catalogued product: minus the sum of distinct allowances, NULL as 0.
WITH hdr AS (
  SELECT DISTINCT company, branch, memo_id FROM memo_header WHERE upper(rtrim(memo_type)) = 'C'
), lines AS (
  SELECT l.company, l.branch, l.memo_id, l.memo_line_no, l.product_id
  FROM memo_line l
  JOIN hdr h ON h.company = l.company AND h.branch = l.branch AND h.memo_id = l.memo_id
  WHERE upper(rtrim(l.memo_type)) = 'C'
    AND EXISTS (SELECT 1 FROM product p WHERE p.company = l.company AND p.product_id = l.product_id)
), adj AS (
  SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_line_no,
         adjustment_type, amount
  FROM memo_adjustment
)
SELECT l.company, l.branch, l.memo_id, l.product_id,
       CAST(-SUM(COALESCE(a.amount, 0)) AS DECIMAL(29,4)) AS total_adjustment
FROM lines l
LEFT JOIN adj a
  ON a.company = l.company AND a.branch = l.branch AND a.memo_type = 'C'
 AND a.memo_id = l.memo_id AND a.memo_line_no = l.memo_line_no AND a.adjustment_type = 1
GROUP BY l.company, l.branch, l.memo_id, l.product_id
