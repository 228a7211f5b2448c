-- Columns: srg_key bigint, shift_no bigint, roster_key bigint, began_at timestamp_ntz,
--          hours decimal(5,2), old_key bigint, outcome string
WITH survivors AS (
    SELECT d.srg_key AS roster_key, coalesce(k.srg_key, d.srg_key) AS kept_key
    FROM roster_dim d
    LEFT JOIN roster_dim k
        ON k.emp_id IS NOT DISTINCT FROM d.emp_id
        AND k.project_id IS NOT DISTINCT FROM d.project_id
        AND k.duty IS NOT DISTINCT FROM d.duty
        AND k.start_date <= d.start_date AND d.start_date <= d.end_date AND d.end_date <= k.end_date
    QUALIFY row_number() OVER (
        PARTITION BY d.srg_key ORDER BY k.end_date DESC, k.start_date, k.srg_key
    ) = 1
)
SELECT srg_key, shift_no, coalesce(kept_key, s.roster_key) AS roster_key, began_at, hours,
       s.roster_key AS old_key,
       CASE WHEN s.roster_key IS NULL THEN 'unlinked' WHEN kept_key IS NULL THEN 'orphan'
            WHEN kept_key = s.roster_key THEN 'kept' ELSE 'moved' END AS outcome
FROM shift_fact s
LEFT JOIN survivors ON survivors.roster_key = s.roster_key
