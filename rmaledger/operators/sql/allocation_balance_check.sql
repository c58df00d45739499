-- Credit memo lines whose settled shares do not add up to the rounded allowance total.
WITH ml AS (
  SELECT DISTINCT company, branch, memo_id, memo_line_no FROM memo_line WHERE upper(rtrim(memo_type)) = 'C'
), adj AS (
  SELECT company, branch, memo_id, memo_line_no, -sum(amount) AS total
  FROM (SELECT DISTINCT company, branch, upper(rtrim(memo_type)) AS memo_type, memo_id, memo_line_no,
               adjustment_type, amount FROM memo_adjustment)
  WHERE adjustment_type = 1 AND memo_type = 'C'
  GROUP BY company, branch, memo_id, memo_line_no
), lots AS (
  SELECT rl.company, rl.branch, rl.memo_id, rl.memo_line_no, rl.return_id, rl.return_line_no,
         rl.credit AS credit_raw, CAST(round(rl.credit, 2) AS DECIMAL(19,2)) AS credit,
         CAST(coalesce(adj.total, 0) AS DECIMAL(29,4)) AS total
  FROM return_line rl
  JOIN ml ON ml.company = rl.company AND ml.branch = rl.branch AND ml.memo_id = rl.memo_id
         AND ml.memo_line_no = rl.memo_line_no
  LEFT JOIN adj ON adj.company = rl.company AND adj.branch = rl.branch AND adj.memo_id = rl.memo_id
               AND adj.memo_line_no = rl.memo_line_no
), weighted AS (
  SELECT *,
         CAST(total * 10000 AS HUGEINT)
           * CAST(CASE WHEN credit = 0 THEN 100 ELSE credit * 100 END AS HUGEINT) AS num,
         CAST(CASE WHEN W IS NULL OR W = 0 THEN 100 ELSE W * 100 END AS HUGEINT) * 100 AS den
  FROM (SELECT *, sum(credit) OVER (PARTITION BY company, branch, memo_id, memo_line_no) AS W FROM lots)
), shares AS (
  -- round(total * n / d, 2) half away from zero, in whole cents without any intermediate rounding
  SELECT *,
         CASE WHEN credit IS NULL THEN NULL
              ELSE CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den)))
                             AS DECIMAL(20,0)) * 0.01 AS DECIMAL(19,2)) END AS share
  FROM weighted
), settled AS (
  SELECT *,
         -- the settling lot is the last by credit ascending (NULL first), return, line
         row_number() OVER (PARTITION BY company, branch, memo_id, memo_line_no
                            ORDER BY credit_raw DESC NULLS LAST, return_id DESC, return_line_no DESC) = 1
           AS is_settling_lot,
         sum(share) OVER (PARTITION BY company, branch, memo_id, memo_line_no) AS share_sum
  FROM shares
), final AS (
  SELECT *,
         CAST(CASE WHEN is_settling_lot THEN share + CAST(round(total, 2) AS DECIMAL(19,2)) - share_sum
                   ELSE share END AS DECIMAL(19,2)) AS settled
  FROM settled
)
SELECT company, branch, memo_id, memo_line_no,
       CAST(round(any_value(total), 2) AS DECIMAL(19,2)) AS rounded_total,
       CAST(sum(settled) AS DECIMAL(29,2)) AS settled_sum, count(*) AS lot_count
FROM final
GROUP BY company, branch, memo_id, memo_line_no
HAVING sum(settled) IS NULL OR sum(settled) <> round(any_value(total), 2)
