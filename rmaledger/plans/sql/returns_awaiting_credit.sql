-- Per customer and month, the value of goods returned but not yet credited in receivables.
WITH rh AS (SELECT DISTINCT company, branch, return_id, bill_to_id, returned_at FROM return_header WHERE returned_at IS NOT NULL),
posted AS (
  SELECT company, entity, document_id, min(posted_at) AS posted_at FROM gl_posting
  WHERE rtrim(upper(source)) = 'AR' AND rtrim(upper(document_type)) = 'C' GROUP BY ALL),
lines AS (
  SELECT r.company, s.customer_id, coalesce(r.credit, 0) AS credit, rh.returned_at,
         CASE WHEN p.posted_at IS NOT NULL THEN greatest(p.posted_at, rh.returned_at) END AS credited_at
  FROM return_line r
  JOIN rh ON rh.company = r.company AND rh.branch = r.branch AND rh.return_id = r.return_id
  LEFT JOIN customer_site s ON s.site_id = rh.bill_to_id
  LEFT JOIN posted p ON p.company = r.company AND p.entity = r.branch AND p.document_id = r.memo_id),
months AS (
  SELECT company, customer_id, CAST(date_trunc('month', returned_at) AS DATE) AS month FROM lines
  UNION
  SELECT company, customer_id, CAST(date_trunc('month', credited_at) AS DATE) FROM lines WHERE credited_at IS NOT NULL),
sums AS (
  SELECT m.company, m.customer_id, m.month,
         coalesce(sum(l.credit) FILTER (l.returned_at >= m.month), 0) AS received,
         coalesce(sum(l.credit) FILTER (l.credited_at >= m.month AND l.credited_at < m.month + INTERVAL 1 MONTH), 0) AS credited,
         coalesce(sum(l.credit) FILTER (l.credited_at IS NULL OR l.credited_at >= m.month + INTERVAL 1 MONTH), 0) AS closing,
         count(*) FILTER (l.credited_at IS NULL OR l.credited_at >= m.month + INTERVAL 1 MONTH) AS open_lines,
         min(l.returned_at) FILTER (l.credited_at IS NULL OR l.credited_at >= m.month + INTERVAL 1 MONTH) AS oldest_open
  FROM months m JOIN lines l ON l.company = m.company AND l.customer_id IS NOT DISTINCT FROM m.customer_id
    AND l.returned_at < m.month + INTERVAL 1 MONTH
  GROUP BY ALL)
SELECT company, customer_id, month,
       coalesce(lag(closing) OVER (PARTITION BY company, customer_id ORDER BY month), 0) AS opening,
       received, credited, closing, open_lines, oldest_open
FROM sums
