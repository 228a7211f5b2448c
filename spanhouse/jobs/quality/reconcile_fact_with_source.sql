-- Columns: spent_month date, source_rows bigint, fact_rows bigint, missing_rows bigint,
--          stale_rows bigint, surplus_rows bigint, source_amount decimal(22,2),
--          fact_amount decimal(22,2)
WITH offered AS (
    SELECT claim_id AS claim_no, emp_id AS employee_id, amount::DECIMAL(12, 2) AS amount,
           nullif(claim_state, '') AS claim_state, spent_on, paid_at
    FROM expense_claims
), sides AS (
    SELECT *, true AS in_source FROM offered
    UNION ALL
    SELECT * EXCLUDE (srg_key), false FROM claim_fact
), judged AS (
    SELECT *, count(DISTINCT in_source) OVER equal_rows = 2 AS is_matched,
           row_number() OVER (equal_rows ORDER BY in_source DESC) > 2 AS is_further_copy
    FROM sides
    WINDOW equal_rows AS (
        PARTITION BY claim_no, employee_id, amount, claim_state, spent_on, paid_at
    )
)
SELECT date_trunc('month', spent_on)::DATE AS spent_month,
       count(*) FILTER (in_source) AS source_rows,
       count(*) FILTER (NOT in_source) AS fact_rows,
       count(*) FILTER (in_source AND NOT is_matched) AS missing_rows,
       count(*) FILTER (NOT in_source AND NOT is_matched) AS stale_rows,
       count(*) FILTER (is_matched AND is_further_copy) AS surplus_rows,
       coalesce(sum(amount) FILTER (in_source), 0)::DECIMAL(22, 2) AS source_amount,
       coalesce(sum(amount) FILTER (NOT in_source), 0)::DECIMAL(22, 2) AS fact_amount
FROM judged
GROUP BY 1
