-- Columns: emp_id bigint, project_id bigint, duty string, start_date timestamp_ntz,
--          end_date timestamp_ntz, already_stored boolean
WITH offered AS (
    SELECT emp_id, project_id, nullif(duty, '') AS duty,
           min(seen_at) AS start_date, max(seen_at) AS end_date
    FROM roster_checks
    GROUP BY 1, 2, 3
), stored AS (
    SELECT * EXCLUDE (srg_key) FROM roster_dim
), inserted AS (
    FROM offered ANTI JOIN stored USING (emp_id, project_id, duty, start_date, end_date)
)
SELECT *, true AS already_stored FROM (FROM inserted INTERSECT FROM stored)
UNION ALL
SELECT *, false FROM (FROM inserted EXCEPT FROM stored)
