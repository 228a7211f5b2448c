-- Columns: srg_key bigint, claim_no bigint, employee_id bigint, amount decimal(12,2),
--          claim_state string, spent_on timestamp_ntz, paid_at timestamp_ntz, is_new boolean
-- Without srg_key, which is handed out in no set order.
WITH offered AS (
    SELECT claim_id AS claim_no, emp_id AS employee_id, amount::DECIMAL(12, 2) AS amount,
           nullif(claim_state, '') AS claim_state, spent_on, paid_at
    FROM expense_claims
), stored AS (
    SELECT * EXCLUDE (srg_key) FROM claim_fact
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true FROM (FROM offered EXCEPT FROM stored)
