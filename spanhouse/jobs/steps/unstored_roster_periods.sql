-- Columns: emp_id bigint, project_id bigint, duty string, start_date timestamp_ntz,
--          end_date timestamp_ntz
SELECT emp_id, project_id, nullif(duty, '') AS duty,
       min(seen_at) AS start_date, max(seen_at) AS end_date
FROM roster_checks
GROUP BY 1, 2, 3
EXCEPT
SELECT * EXCLUDE (srg_key) FROM roster_dim
