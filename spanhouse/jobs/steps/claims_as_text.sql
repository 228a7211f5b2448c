-- Columns: claim_id bigint, amount string, filed_at string
SELECT claim_id,
       regexp_replace(regexp_replace(amount::VARCHAR, '\.?0*$', ''), '^(-?)0\.', '\1.') AS amount,
       upper(strftime(filed_at, '%d-%b-%y')) AS filed_at
FROM expense_claims
