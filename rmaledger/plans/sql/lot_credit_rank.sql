-- Tied lots numbered within their memo line by credit (NULL first), then return and line.
SELECT company, branch, return_id, return_line_no, memo_id, memo_line_no,
       CAST(row_number() OVER w AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY company, branch, memo_id, memo_line_no) AS lot_count,
       row_number() OVER w = count(*) OVER (PARTITION BY company, branch, memo_id, memo_line_no) AS is_last
FROM return_line
WHERE memo_id IS NOT NULL AND memo_line_no IS NOT NULL
WINDOW w AS (PARTITION BY company, branch, memo_id, memo_line_no
             ORDER BY credit ASC NULLS FIRST, return_id, return_line_no)
