-- Rows, debit and credit per posting day and normalised source, late rows included.
SELECT CAST(posted_at AS DATE) AS day, upper(rtrim(source)) AS source, count(*) AS row_count,
       CAST(sum(coalesce(debit, 0)) AS DECIMAL(29,4)) AS debit_total,
       CAST(sum(coalesce(credit, 0)) AS DECIMAL(29,4)) AS credit_total
FROM gl_posting
GROUP BY 1, 2
