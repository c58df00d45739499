-- Return lines whose return has no header.
SELECT rl.company, rl.branch, rl.return_id, rl.return_line_no, rl.memo_id,
       rl.memo_line_no IS NOT NULL AS tied, rl.credit
FROM return_line rl
WHERE NOT EXISTS (SELECT 1 FROM return_header h
                  WHERE h.company = rl.company AND h.branch = rl.branch AND h.return_id = rl.return_id)
