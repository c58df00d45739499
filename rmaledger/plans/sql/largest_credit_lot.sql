-- Per memo line, the tied lot with the greatest credit (NULL lowest; ties to the later return line).
WITH lots AS (
  SELECT company, branch, memo_id, memo_line_no, return_id, return_line_no, credit,
         row_number() OVER (PARTITION BY company, branch, memo_id, memo_line_no
                            ORDER BY credit DESC NULLS LAST, return_id DESC, return_line_no DESC) AS rn,
         sum(credit) OVER (PARTITION BY company, branch, memo_id, memo_line_no) AS total_credit
  FROM return_line WHERE memo_id IS NOT NULL AND memo_line_no IS NOT NULL)
SELECT company, branch, memo_id, memo_line_no, return_id, return_line_no, credit, total_credit
FROM lots WHERE rn = 1
