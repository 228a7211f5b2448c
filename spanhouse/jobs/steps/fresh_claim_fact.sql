-- Columns: srg_key bigint, claim_no bigint, employee_id bigint, amount decimal(12,2),
--          claim_state string, spent_on timestamp_ntz, paid_at timestamp_ntz
WITH offered AS (
    SELECT claim_id AS claim_no, emp_id AS employee_id, amount::DECIMAL(12, 2) AS amount,
           nullif(claim_state, '') AS claim_state, spent_on, paid_at
    FROM expense_claims
)
SELECT row_number() OVER (
           ORDER BY claim_no NULLS FIRST
       ) AS srg_key,
       *
FROM offered
