-- Per memo line: minus the sum of its distinct price allowances (type 1).
WITH adj AS (
  SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_line_no,
         adjustment_type, amount
  FROM memo_adjustment
)
SELECT company, branch, memo_type, memo_id, memo_line_no,
       CAST(-SUM(amount) AS DECIMAL(29,4)) AS total_adjustment
FROM adj
WHERE adjustment_type = 1
GROUP BY company, branch, memo_type, memo_id, memo_line_no
