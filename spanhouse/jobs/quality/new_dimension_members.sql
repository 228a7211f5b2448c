-- Columns: emp_id bigint, project_id bigint, duty string, start_date timestamp_ntz,
--          end_date timestamp_ntz
WITH offered AS (
    SELECT emp_id, project_id, nullif(duty, '') AS duty,
           min(seen_at) AS start_date, max(seen_at) AS end_date
    FROM roster_checks
    GROUP BY 1, 2, 3
)
SELECT *
FROM offered o
ANTI JOIN roster_dim d
    ON d.emp_id IS NOT DISTINCT FROM o.emp_id
    AND d.project_id IS NOT DISTINCT FROM o.project_id
    AND d.duty IS NOT DISTINCT FROM o.duty
