-- Columns: srg_key bigint, emp_id bigint, project_id bigint, duty string, start_date timestamp_ntz,
--          end_date timestamp_ntz, is_new boolean
-- Without srg_key, which is handed out in no set order.
WITH offered AS (
    SELECT emp_id, project_id, nullif(duty, '') AS duty,
           min(seen_at) AS start_date, max(seen_at) AS end_date
    FROM roster_checks
    GROUP BY 1, 2, 3
), stored AS (
    SELECT * EXCLUDE (srg_key) FROM roster_dim
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true FROM (FROM offered EXCEPT FROM stored)
