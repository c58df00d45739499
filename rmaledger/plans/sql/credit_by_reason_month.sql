-- Returned credit and line count per normalised reason and month of return.
WITH h AS (SELECT DISTINCT company, branch, return_id, returned_at FROM return_header)
SELECT coalesce(rtrim(upper(rl.reason)), 'Unspecific') AS reason,
       CAST(date_trunc('month', h.returned_at) AS DATE) AS month,
       count(*) AS line_count, sum(rl.credit) AS credit_total
FROM return_line rl
JOIN h ON h.company = rl.company AND h.branch = rl.branch AND h.return_id = rl.return_id
GROUP BY 1, 2
