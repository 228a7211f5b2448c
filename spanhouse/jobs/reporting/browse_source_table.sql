-- Columns: row_no bigint, claim_id bigint, category string, amount decimal(12,4),
--          claim_state string, memo string, matched_rows bigint, total_rows bigint
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, claim_id) AS row_no,
       claim_id, category, amount, claim_state, memo,
       count(*) OVER () AS matched_rows, (SELECT count(*) FROM expense_claims) AS total_rows
FROM (SELECT *, lower(concat_ws(' ', *COLUMNS(*))) AS shown FROM expense_claims)
WHERE contains(shown, 'paid') AND contains(shown, 'rail')
QUALIFY row_no BETWEEN 11 AND 20
