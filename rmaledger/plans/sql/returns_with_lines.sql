-- Return headers that have at least one return line.
SELECT DISTINCT h.* FROM return_header h
WHERE EXISTS (SELECT 1 FROM return_line l
              WHERE l.company = h.company AND l.branch = h.branch AND l.return_id = h.return_id)
