-- Return lines that name a memo but no memo line.
SELECT company, branch, return_id, return_line_no, memo_id, product_id, credit
FROM return_line WHERE memo_id IS NOT NULL AND memo_line_no IS NULL
