-- Columns: attempt int, misfit_rows bigint, loaded boolean, fact_rows bigint, date_rows bigint
WITH attempts AS (
    SELECT attempt, (
        SELECT count(*) FROM expense_claims
        WHERE abs(round(amount, 2)) >= too_much OR strlen(memo) > memo_bytes
    ) AS misfit_rows
    FROM (VALUES (1, 10000000000, 200), (2, 1000, 4000), (3, 10000000000, 4000))
        AS sizes(attempt, too_much, memo_bytes)
)
SELECT attempt, misfit_rows, misfit_rows = 0 AS loaded,
       if(loaded, (SELECT count(*) FROM expense_claims), 0) AS fact_rows,
       if(loaded, (SELECT count(DISTINCT filed_at::DATE) FROM expense_claims), 0) AS date_rows
FROM attempts
