-- Memo lines whose memo header exists (memo types normalised on both sides).
SELECT l.company, l.branch, rtrim(upper(l.memo_type)) AS memo_type, l.memo_id, l.memo_line_no, l.product_id
FROM memo_line l
WHERE EXISTS (SELECT 1 FROM memo_header h
              WHERE h.company = l.company AND h.branch = l.branch
                AND rtrim(upper(h.memo_type)) = rtrim(upper(l.memo_type)) AND h.memo_id = l.memo_id)
