-- Columns: claim_id bigint, reason string
WITH claims AS (
    SELECT * REPLACE (nullif(claim_state, '') AS claim_state) FROM expense_claims
)
SELECT claim_id,
       CASE WHEN NOT EXISTS (
                SELECT 1 FROM claim_fact f
                WHERE f.claim_no = c.claim_id
                  AND f.employee_id IS NOT DISTINCT FROM c.emp_id
                  AND f.amount IS NOT DISTINCT FROM round(c.amount, 2)
                  AND f.claim_state IS NOT DISTINCT FROM c.claim_state
                  AND f.spent_on IS NOT DISTINCT FROM c.spent_on
                  AND f.paid_at IS NOT DISTINCT FROM c.paid_at
            ) THEN 'new'
            WHEN emp_id IS NULL OR amount IS NULL OR claim_state IS NULL
                OR spent_on IS NULL OR paid_at IS NULL THEN 'null_value'
            ELSE 'rounding'
       END AS reason
FROM claims c
WHERE NOT EXISTS (
    SELECT 1 FROM claim_fact f
    WHERE f.claim_no = c.claim_id AND f.employee_id = c.emp_id AND f.amount = c.amount
      AND f.claim_state = c.claim_state AND f.spent_on = c.spent_on AND f.paid_at = c.paid_at
)
