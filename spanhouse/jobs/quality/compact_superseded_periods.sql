-- Columns: srg_key bigint, kept_key bigint, kept_start timestamp_ntz, kept_end timestamp_ntz,
--          superseded boolean
SELECT d.srg_key, coalesce(k.srg_key, d.srg_key) AS kept_key,
       coalesce(k.start_date, d.start_date) AS kept_start,
       coalesce(k.end_date, d.end_date) AS kept_end, kept_key <> d.srg_key AS superseded
FROM roster_dim d
LEFT JOIN roster_dim k
    ON k.emp_id IS NOT DISTINCT FROM d.emp_id
    AND k.project_id IS NOT DISTINCT FROM d.project_id
    AND k.duty IS NOT DISTINCT FROM d.duty
    AND k.start_date <= d.start_date AND d.start_date <= d.end_date AND d.end_date <= k.end_date
QUALIFY row_number() OVER (
    PARTITION BY d.srg_key ORDER BY k.end_date DESC, k.start_date, k.srg_key
) = 1
