-- Each return line's sales order line, ordering customer and receiving customer.
SELECT rl.company, rl.branch, rl.return_id, rl.return_line_no,
       so.order_id AS sales_order_id, so.ship_warehouse,
       so.customer_id AS ordering_customer_id, s.customer_id AS receiving_customer_id
FROM return_line rl
LEFT JOIN sales_order_line so ON so.company = rl.company AND so.branch = rl.branch
  AND so.order_id = rl.order_id AND so.order_line_no = rl.order_line_no
LEFT JOIN customer_site s ON s.site_id = so.ship_to_id
