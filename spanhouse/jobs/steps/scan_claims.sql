-- Columns: claim_id bigint, emp_id bigint, category string, claimed_text string,
--          amount decimal(12,4), claim_state string, spent_on timestamp_ntz,
--          filed_at timestamp_ntz, paid_at timestamp_ntz, memo string
SELECT * FROM expense_claims
