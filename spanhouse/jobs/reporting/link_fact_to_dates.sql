-- Columns: srg_key bigint, claim_no bigint, amount decimal(12,2), spent_key bigint, paid_key bigint
WITH days AS (
    SELECT DISTINCT moment::DATE AS day
    FROM (SELECT unnest([spent_on, paid_at]) AS moment FROM claim_fact)
    WHERE moment IS NOT NULL
), keyed AS (
    SELECT day, row_number() OVER (ORDER BY day) AS day_key FROM days
)
SELECT srg_key, claim_no, amount, spent.day_key AS spent_key, paid.day_key AS paid_key
FROM claim_fact
LEFT JOIN keyed spent ON spent.day = spent_on::DATE
LEFT JOIN keyed paid ON paid.day = paid_at::DATE
