-- Key checks per keyed table after codes are normalised and repeated rows merged.
SELECT 'memo_header' AS table_name,
       (SELECT coalesce(sum(CASE WHEN company IS NULL OR branch IS NULL OR memo_type IS NULL OR memo_id IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_date, complete_date, bill_to_id, memo_amount, ship_to_id FROM memo_header)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_date, complete_date, bill_to_id, memo_amount, ship_to_id FROM memo_header)
          WHERE company IS NOT NULL AND branch IS NOT NULL AND memo_type IS NOT NULL AND memo_id IS NOT NULL GROUP BY company, branch, memo_type, memo_id HAVING count(*) > 1)) AS conflicting_key_rows,
       0 AS nonpositive_line_rows
UNION ALL
SELECT 'memo_line' AS table_name,
       (SELECT coalesce(sum(CASE WHEN company IS NULL OR branch IS NULL OR memo_type IS NULL OR memo_id IS NULL OR memo_line_no IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_line_no, product_id, fill_qty, fill_uom, stock_qty, stock_uom, order_line_ref, ship_date, ship_to_id FROM memo_line)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_line_no, product_id, fill_qty, fill_uom, stock_qty, stock_uom, order_line_ref, ship_date, ship_to_id FROM memo_line)
          WHERE company IS NOT NULL AND branch IS NOT NULL AND memo_type IS NOT NULL AND memo_id IS NOT NULL AND memo_line_no IS NOT NULL GROUP BY company, branch, memo_type, memo_id, memo_line_no HAVING count(*) > 1)) AS conflicting_key_rows,
       (SELECT coalesce(sum(CASE WHEN memo_line_no <= 0 THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_line_no, product_id, fill_qty, fill_uom, stock_qty, stock_uom, order_line_ref, ship_date, ship_to_id FROM memo_line)) AS nonpositive_line_rows
UNION ALL
SELECT 'return_header' AS table_name,
       (SELECT coalesce(sum(CASE WHEN company IS NULL OR branch IS NULL OR return_id IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM return_header)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM return_header)
          WHERE company IS NOT NULL AND branch IS NOT NULL AND return_id IS NOT NULL GROUP BY company, branch, return_id HAVING count(*) > 1)) AS conflicting_key_rows,
       0 AS nonpositive_line_rows
UNION ALL
SELECT 'return_line' AS table_name,
       (SELECT coalesce(sum(CASE WHEN company IS NULL OR branch IS NULL OR return_id IS NULL OR return_line_no IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * REPLACE (upper(rtrim(memo_type)) AS memo_type) FROM return_line)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * REPLACE (upper(rtrim(memo_type)) AS memo_type) FROM return_line)
          WHERE company IS NOT NULL AND branch IS NOT NULL AND return_id IS NOT NULL AND return_line_no IS NOT NULL GROUP BY company, branch, return_id, return_line_no HAVING count(*) > 1)) AS conflicting_key_rows,
       (SELECT coalesce(sum(CASE WHEN return_line_no <= 0 THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * REPLACE (upper(rtrim(memo_type)) AS memo_type) FROM return_line)) AS nonpositive_line_rows
UNION ALL
SELECT 'branch_product' AS table_name,
       (SELECT coalesce(sum(CASE WHEN company IS NULL OR branch IS NULL OR product_id IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM branch_product)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM branch_product)
          WHERE company IS NOT NULL AND branch IS NOT NULL AND product_id IS NOT NULL GROUP BY company, branch, product_id HAVING count(*) > 1)) AS conflicting_key_rows,
       0 AS nonpositive_line_rows
UNION ALL
SELECT 'product' AS table_name,
       (SELECT coalesce(sum(CASE WHEN company IS NULL OR product_id IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM product)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM product)
          WHERE company IS NOT NULL AND product_id IS NOT NULL GROUP BY company, product_id HAVING count(*) > 1)) AS conflicting_key_rows,
       0 AS nonpositive_line_rows
UNION ALL
SELECT 'sales_type' AS table_name,
       (SELECT coalesce(sum(CASE WHEN sales_type_id IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM sales_type)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM sales_type)
          WHERE sales_type_id IS NOT NULL GROUP BY sales_type_id HAVING count(*) > 1)) AS conflicting_key_rows,
       0 AS nonpositive_line_rows
UNION ALL
SELECT 'sales_order_line' AS table_name,
       (SELECT coalesce(sum(CASE WHEN company IS NULL OR branch IS NULL OR order_id IS NULL OR order_line_no IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM sales_order_line)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM sales_order_line)
          WHERE company IS NOT NULL AND branch IS NOT NULL AND order_id IS NOT NULL AND order_line_no IS NOT NULL GROUP BY company, branch, order_id, order_line_no HAVING count(*) > 1)) AS conflicting_key_rows,
       (SELECT coalesce(sum(CASE WHEN order_line_no <= 0 THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM sales_order_line)) AS nonpositive_line_rows
UNION ALL
SELECT 'gl_posting' AS table_name,
       (SELECT coalesce(sum(CASE WHEN subpost IS NULL OR sequence IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * REPLACE (upper(rtrim(source)) AS source, upper(rtrim(document_type)) AS document_type) FROM gl_posting)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * REPLACE (upper(rtrim(source)) AS source, upper(rtrim(document_type)) AS document_type) FROM gl_posting)
          WHERE subpost IS NOT NULL AND sequence IS NOT NULL GROUP BY subpost, sequence HAVING count(*) > 1)) AS conflicting_key_rows,
       0 AS nonpositive_line_rows
UNION ALL
SELECT 'gl_document_type' AS table_name,
       (SELECT coalesce(sum(CASE WHEN source IS NULL OR document_type IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * REPLACE (upper(rtrim(source)) AS source, upper(rtrim(document_type)) AS document_type) FROM gl_document_type)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * REPLACE (upper(rtrim(source)) AS source, upper(rtrim(document_type)) AS document_type) FROM gl_document_type)
          WHERE source IS NOT NULL AND document_type IS NOT NULL GROUP BY source, document_type HAVING count(*) > 1)) AS conflicting_key_rows,
       0 AS nonpositive_line_rows
UNION ALL
SELECT 'customer_site' AS table_name,
       (SELECT coalesce(sum(CASE WHEN site_id IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM customer_site)) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM customer_site)
          WHERE site_id IS NOT NULL GROUP BY site_id HAVING count(*) > 1)) AS conflicting_key_rows,
       0 AS nonpositive_line_rows
