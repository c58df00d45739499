-- Distinct memo-to-return pairs on return lines with their line counts.
SELECT company, branch, memo_id, return_id, count(*) AS line_count
FROM return_line WHERE memo_id IS NOT NULL
GROUP BY company, branch, memo_id, return_id
