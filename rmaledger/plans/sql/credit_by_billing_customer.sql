-- Returned credit, returns and lines per billing customer (NULL customer is its own row).
WITH h AS (SELECT DISTINCT company, branch, return_id, bill_to_id FROM return_header)
SELECT s.customer_id,
       count(DISTINCT rl.company || '|' || rl.branch || '|' || CAST(rl.return_id AS VARCHAR)) AS return_count,
       count(*) AS line_count,
       sum(rl.credit) AS credit_total
FROM return_line rl
LEFT JOIN h ON h.company = rl.company AND h.branch = rl.branch AND h.return_id = rl.return_id
LEFT JOIN customer_site s ON s.site_id = h.bill_to_id
GROUP BY s.customer_id
