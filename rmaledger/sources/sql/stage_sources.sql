-- Rows read and rows kept after staging, per source table; four tables keep one copy of repeated rows.
-- Repeats are judged after codes are normalised, so 'c' and 'C ' rows can merge.
SELECT 'memo_header' AS table_name, (SELECT count(*) FROM memo_header) AS rows_read,
       (SELECT count(*) FROM memo_header) AS rows_staged
UNION ALL
SELECT 'memo_line' AS table_name, (SELECT count(*) FROM memo_line) AS rows_read,
       (SELECT count(*) FROM memo_line) AS rows_staged
UNION ALL
SELECT 'memo_adjustment' AS table_name, (SELECT count(*) FROM memo_adjustment) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT company, branch, upper(rtrim(memo_type)), memo_id,
                                        memo_line_no, adjustment_type, amount FROM memo_adjustment)) AS rows_staged
UNION ALL
SELECT 'return_header' AS table_name, (SELECT count(*) FROM return_header) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM return_header)) AS rows_staged
UNION ALL
SELECT 'return_line' AS table_name, (SELECT count(*) FROM return_line) AS rows_read,
       (SELECT count(*) FROM return_line) AS rows_staged
UNION ALL
SELECT 'branch_product' AS table_name, (SELECT count(*) FROM branch_product) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM branch_product)) AS rows_staged
UNION ALL
SELECT 'product' AS table_name, (SELECT count(*) FROM product) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM product)) AS rows_staged
UNION ALL
SELECT 'sales_type' AS table_name, (SELECT count(*) FROM sales_type) AS rows_read,
       (SELECT count(*) FROM sales_type) AS rows_staged
UNION ALL
SELECT 'sales_order_line' AS table_name, (SELECT count(*) FROM sales_order_line) AS rows_read,
       (SELECT count(*) FROM sales_order_line) AS rows_staged
UNION ALL
SELECT 'gl_posting' AS table_name, (SELECT count(*) FROM gl_posting) AS rows_read,
       (SELECT count(*) FROM gl_posting) AS rows_staged
UNION ALL
SELECT 'gl_document_type' AS table_name, (SELECT count(*) FROM gl_document_type) AS rows_read,
       (SELECT count(*) FROM gl_document_type) AS rows_staged
UNION ALL
SELECT 'customer_site' AS table_name, (SELECT count(*) FROM customer_site) AS rows_read,
       (SELECT count(*) FROM customer_site) AS rows_staged
