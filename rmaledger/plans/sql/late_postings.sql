-- Postings entered more than thirty days after their posting date, with whole days of delay.
SELECT subpost, sequence, source, posted_at, created_at,
       CAST(date_diff('microsecond', posted_at, created_at) // 86400000000 AS BIGINT) AS lag_days
FROM gl_posting
WHERE created_at > posted_at + INTERVAL 30 DAY
