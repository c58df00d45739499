-- Effective stock unit: a blank unit takes the sales order line's unit; NULL stays NULL.
SELECT rl.company, rl.branch, rl.return_id, rl.return_line_no,
       CASE WHEN rl.stock_uom IS NULL OR trim(rl.stock_uom) <> '' THEN rl.stock_uom
            ELSE so.product_uom END AS stock_uom
FROM return_line rl
LEFT JOIN sales_order_line so ON so.company = rl.company AND so.branch = rl.branch
  AND so.order_id = rl.order_id AND so.order_line_no = rl.order_line_no
