-- Credit memo products paired with the memo's untied return lots, or one placeholder when none.
WITH h AS (SELECT DISTINCT company, branch, memo_id FROM memo_header WHERE upper(rtrim(memo_type)) = 'C'),
untied AS (SELECT * FROM return_line WHERE memo_id IS NOT NULL AND memo_line_no IS NULL),
um AS (SELECT DISTINCT company, branch, memo_id FROM untied),
bp AS (SELECT DISTINCT * FROM branch_product),
p AS (SELECT DISTINCT * FROM product),
mp AS (
  SELECT DISTINCT l.company, l.branch, l.memo_id, l.product_id
  FROM memo_line l
  JOIN h ON h.company = l.company AND h.branch = l.branch AND h.memo_id = l.memo_id
  JOIN um ON um.company = l.company AND um.branch = l.branch AND um.memo_id = l.memo_id
  WHERE upper(rtrim(l.memo_type)) = 'C'
), lines AS (
  SELECT l.company, l.branch, l.memo_id, l.memo_line_no, l.product_id
  FROM memo_line l JOIN h ON h.company = l.company AND h.branch = l.branch AND h.memo_id = l.memo_id
  WHERE upper(rtrim(l.memo_type)) = 'C'
), adj AS (
  SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_line_no,
         adjustment_type, amount
  FROM memo_adjustment
), adjp AS (
  SELECT l.company, l.branch, l.memo_id, l.product_id, -sum(coalesce(a.amount, 0)) AS total
  FROM lines l
  LEFT JOIN adj a ON a.company = l.company AND a.branch = l.branch AND a.memo_type = 'C'
                 AND a.memo_id = l.memo_id AND a.memo_line_no = l.memo_line_no AND a.adjustment_type = 1
  GROUP BY l.company, l.branch, l.memo_id, l.product_id
), rh AS (SELECT DISTINCT company, branch, return_id, bill_to_id FROM return_header)
SELECT mp.company, mp.branch, mp.memo_id, mp.product_id, u.return_id, u.return_line_no,
       CAST(round(u.credit, 2) AS DECIMAL(19,2)) AS credit,
       CAST(coalesce(adjp.total, 0) AS DECIMAL(29,4)) AS total_adjustment,
       replace(CASE WHEN p.shippable = 1 THEN bp.sales_template ELSE bp.service_template END,
               '@@', coalesce(st.segment, '00')) AS gl_account,
       s.customer_id AS billing_customer_id
FROM mp
JOIN bp ON bp.company = mp.company AND bp.branch = mp.branch AND bp.product_id = mp.product_id
JOIN p ON p.company = mp.company AND p.product_id = mp.product_id
LEFT JOIN untied u ON u.company = mp.company AND u.branch = mp.branch AND u.memo_id = mp.memo_id
                  AND u.product_id = mp.product_id
LEFT JOIN adjp ON adjp.company = mp.company AND adjp.branch = mp.branch AND adjp.memo_id = mp.memo_id
              AND adjp.product_id = mp.product_id
LEFT JOIN sales_type st ON st.sales_type_id = u.sales_type_id
LEFT JOIN rh ON rh.company = u.company AND rh.branch = u.branch AND rh.return_id = u.return_id
LEFT JOIN customer_site s ON s.site_id = rh.bill_to_id
