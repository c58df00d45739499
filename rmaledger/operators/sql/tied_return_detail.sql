-- Credit memo lines paired with the return lots tied to them, with account, allowance total and unit.
WITH h AS (SELECT DISTINCT company, branch, memo_id FROM memo_header WHERE upper(rtrim(memo_type)) = 'C'),
ml AS (
  SELECT l.company, l.branch, l.memo_id, l.memo_line_no, l.product_id, l.stock_qty
  FROM memo_line l JOIN h ON h.company = l.company AND h.branch = l.branch AND h.memo_id = l.memo_id
  WHERE upper(rtrim(l.memo_type)) = 'C'
), rh AS (SELECT DISTINCT company, branch, return_id FROM return_header),
bp AS (SELECT DISTINCT * FROM branch_product),
p AS (SELECT DISTINCT * FROM product),
adj AS (
  SELECT company, branch, memo_id, memo_line_no, -sum(amount) AS total
  FROM (SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_line_no,
               adjustment_type, amount FROM memo_adjustment)
  WHERE adjustment_type = 1 AND memo_type = 'C'
  GROUP BY company, branch, memo_id, memo_line_no
)
SELECT ml.company, ml.branch, ml.memo_id, ml.memo_line_no, rl.return_id, rl.return_line_no, ml.product_id,
       CAST(round(rl.credit, 2) AS DECIMAL(19,2)) AS credit,
       CAST(coalesce(adj.total, 0) AS DECIMAL(29,4)) AS total_adjustment,
       replace(CASE WHEN p.shippable = 1 THEN bp.sales_template ELSE bp.service_template END,
               '@@', coalesce(st.segment, '00')) AS gl_account,
       CASE WHEN rl.stock_uom IS NULL OR trim(rl.stock_uom) <> '' THEN rl.stock_uom
            ELSE so.product_uom END AS stock_uom,
       ml.stock_qty AS memo_stock_qty
FROM ml
JOIN return_line rl ON rl.company = ml.company AND rl.branch = ml.branch AND rl.memo_id = ml.memo_id
                   AND rl.memo_line_no = ml.memo_line_no
JOIN rh ON rh.company = rl.company AND rh.branch = rl.branch AND rh.return_id = rl.return_id
JOIN bp ON bp.company = ml.company AND bp.branch = ml.branch AND bp.product_id = ml.product_id
JOIN p ON p.company = ml.company AND p.product_id = ml.product_id
LEFT JOIN adj ON adj.company = ml.company AND adj.branch = ml.branch AND adj.memo_id = ml.memo_id
             AND adj.memo_line_no = ml.memo_line_no
LEFT JOIN sales_type st ON st.sales_type_id = rl.sales_type_id
LEFT JOIN sales_order_line so ON so.company = rl.company AND so.branch = rl.branch
                             AND so.order_id = rl.order_id AND so.order_line_no = rl.order_line_no
