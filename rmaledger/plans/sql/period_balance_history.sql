-- Each account's monthly balance as it stood after each month of entry.
WITH entered AS (
  SELECT company, account, CAST(date_trunc('month', posted_at) AS DATE) AS month,
         CAST(date_trunc('month', created_at) AS DATE) AS entry_month,
         count(*) AS row_count, sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS change
  FROM gl_posting
  WHERE posted_at IS NOT NULL AND created_at IS NOT NULL
  GROUP BY ALL)
SELECT company, account, month, entry_month, row_count, change,
       sum(change) OVER (PARTITION BY company, account, month ORDER BY entry_month) AS balance
FROM entered
