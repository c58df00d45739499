-- Debit and credit totals per company, account and month of posting, all sources.
SELECT company, account, CAST(date_trunc('month', posted_at) AS DATE) AS month,
       count(*) AS row_count,
       sum(coalesce(debit, 0)) AS debit_total,
       sum(coalesce(credit, 0)) AS credit_total,
       sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS net
FROM gl_posting
GROUP BY company, account, CAST(date_trunc('month', posted_at) AS DATE)
