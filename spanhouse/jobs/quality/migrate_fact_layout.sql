-- Columns: srg_key bigint, claim_no bigint, employee_id bigint, amount decimal(14,4),
--          status string, spent_on timestamp_ntz, paid_at timestamp_ntz, category string,
--          filed_at timestamp_ntz
SELECT srg_key, claim_no, employee_id, f.amount::DECIMAL(14, 4) AS amount, f.claim_state AS status,
       f.spent_on, f.paid_at, nullif(category, '') AS category, filed_at
FROM claim_fact f
LEFT JOIN expense_claims ON claim_id = claim_no
