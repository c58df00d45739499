-- Natural id, side, signed amount, posted flag and non-zero test of every posting.
SELECT CAST(subpost AS VARCHAR) || '-' || CAST(sequence AS VARCHAR) AS natural_id, subpost, sequence,
       CASE WHEN debit IS NOT NULL AND debit <> 0 THEN 'debit' ELSE 'credit' END AS amount_side,
       CASE WHEN debit IS NOT NULL AND debit <> 0 THEN debit ELSE credit END AS amount,
       CASE WHEN posted = 1 THEN 'Y' ELSE 'N' END AS posted_flag,
       COALESCE((CASE WHEN debit IS NOT NULL AND debit <> 0 THEN debit ELSE credit END) <> 0, false)
         AS nonzero
FROM gl_posting
