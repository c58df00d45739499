-- Per memo with price allowances: negated total, quantities once per allowance, greatest units.
WITH adj AS (
  SELECT DISTINCT company, branch, rtrim(upper(memo_type)) AS memo_type, memo_id, memo_line_no,
         adjustment_type, amount
  FROM memo_adjustment WHERE adjustment_type = 1
), ml AS (
  SELECT company, branch, rtrim(upper(memo_type)) AS memo_type, memo_id, memo_line_no,
         fill_qty, stock_qty, fill_uom, stock_uom
  FROM memo_line
)
SELECT ml.company, ml.branch, ml.memo_type, ml.memo_id,
       -sum(adj.amount) AS total_adjustment,
       sum(ml.fill_qty) AS fill_qty_sum, sum(ml.stock_qty) AS stock_qty_sum,
       max(ml.fill_uom) AS fill_uom_max, max(ml.stock_uom) AS stock_uom_max
FROM ml JOIN adj USING (company, branch, memo_type, memo_id, memo_line_no)
GROUP BY ml.company, ml.branch, ml.memo_type, ml.memo_id
