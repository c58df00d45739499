-- The twenty products with the most returned credit.
WITH p AS (
  SELECT product_id, sum(credit) AS credit_total, count(*) AS line_count
  FROM return_line GROUP BY product_id HAVING sum(credit) IS NOT NULL
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY credit_total DESC, product_id ASC) AS INTEGER) AS rank FROM p
)
SELECT product_id, credit_total, line_count, rank FROM r WHERE rank <= 20
