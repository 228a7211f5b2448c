-- Columns: srg_key bigint, claim_no bigint, employee_id bigint, amount decimal(12,2),
--          claim_state string, spent_on timestamp_ntz, paid_at timestamp_ntz, versions bigint,
--          amount_change decimal(13,2)
SELECT *,
       count(DISTINCT row(employee_id, amount, claim_state, spent_on, paid_at)) OVER claim
           AS versions,
       amount - first_value(amount) OVER (claim ORDER BY srg_key) AS amount_change
FROM claim_fact
WHERE claim_no IS NOT NULL
WINDOW claim AS (PARTITION BY claim_no)
QUALIFY srg_key = max(srg_key) OVER claim
