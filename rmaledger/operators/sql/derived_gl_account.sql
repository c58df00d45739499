-- Revenue account of each return line from its own product's branch setup.
WITH bp AS (SELECT DISTINCT * FROM branch_product),
     p AS (SELECT DISTINCT * FROM product)
SELECT rl.company, rl.branch, rl.return_id, rl.return_line_no, rl.product_id, rl.sales_type_id,
       replace(CASE WHEN p.shippable = 1 THEN bp.sales_template ELSE bp.service_template END,
               '@@', COALESCE(st.segment, '00')) AS gl_account
FROM return_line rl
JOIN bp ON bp.company = rl.company AND bp.branch = rl.branch AND bp.product_id = rl.product_id
JOIN p ON p.company = rl.company AND p.product_id = rl.product_id
LEFT JOIN sales_type st ON st.sales_type_id = rl.sales_type_id
