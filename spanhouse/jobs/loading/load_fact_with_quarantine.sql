-- Columns: claim_id bigint, srg_key bigint, claimed decimal(8,2), filed_at timestamp_ntz,
--          reason string
-- Without srg_key, which is handed out in no set order.
WITH parsed AS (
    SELECT *,
           CASE WHEN is_number AND abs(try_cast(claimed_text AS DOUBLE)) < 0.001 THEN 0
                WHEN is_number THEN try_cast(trim(claimed_text) AS DECIMAL(38, 2))
           END AS rounded
    FROM (
        SELECT *, regexp_full_match(
            claimed_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        ) AS is_number
        FROM expense_claims
    )
), judged AS (
    SELECT *,
           CASE WHEN claimed_text <> '' AND NOT is_number THEN 'not_a_number'
                WHEN is_number AND (rounded IS NULL OR abs(rounded) >= 1000000) THEN 'overflow'
                WHEN strlen(memo) > 200 THEN 'too_long'
           END AS reason
    FROM parsed
)
SELECT claim_id, if(reason IS NULL, rounded, NULL)::DECIMAL(8, 2) AS claimed, filed_at, reason
FROM judged
