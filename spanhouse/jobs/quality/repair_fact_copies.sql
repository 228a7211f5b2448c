-- Columns: srg_key bigint, claim_no bigint, employee_id bigint, amount decimal(12,2),
--          claim_state string, spent_on timestamp_ntz, paid_at timestamp_ntz, copies bigint
SELECT min(srg_key) AS srg_key, * EXCLUDE (srg_key), count(*) AS copies
FROM claim_fact
GROUP BY ALL
