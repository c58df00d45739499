-- Distinct return headers dated after the default cutoff of 2025-01-01.
SELECT DISTINCT company, branch, return_id, bill_to_id, returned_at
FROM return_header
WHERE returned_at > TIMESTAMP '2025-01-01 00:00:00'
