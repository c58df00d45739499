-- Every posting, staged: normalised codes, natural id, side, signed amount, posted flag.
SELECT CAST(subpost AS VARCHAR) || '-' || CAST(sequence AS VARCHAR) AS natural_id,
       subpost, sequence, company, upper(rtrim(source)) AS source,
       upper(rtrim(document_type)) AS document_type, document_id, account,
       CASE WHEN debit IS NOT NULL AND debit <> 0 THEN 'debit' ELSE 'credit' END AS amount_side,
       CASE WHEN debit IS NOT NULL AND debit <> 0 THEN debit ELSE credit END AS amount,
       CASE WHEN posted = 1 THEN 'Y' ELSE 'N' END AS posted_flag, posted_at
FROM gl_posting
