-- Distinct branch product setups used by at least one memo line.
SELECT DISTINCT bp.company, bp.branch, bp.product_id, bp.sales_template, bp.service_template
FROM branch_product bp
WHERE EXISTS (SELECT 1 FROM memo_line l
              WHERE l.company = bp.company AND l.branch = bp.branch AND l.product_id = bp.product_id)
