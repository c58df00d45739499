-- Each tied lot with its memo line's total credit and lot count.
SELECT company, branch, return_id, return_line_no, memo_id, memo_line_no, credit,
       sum(credit) OVER g AS total_credit, count(*) OVER g AS lot_count
FROM return_line
WHERE memo_id IS NOT NULL AND memo_line_no IS NOT NULL
WINDOW g AS (PARTITION BY company, branch, memo_id, memo_line_no)
