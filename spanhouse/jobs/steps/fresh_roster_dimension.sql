-- Columns: srg_key bigint, emp_id bigint, project_id bigint, duty string, start_date timestamp_ntz,
--          end_date timestamp_ntz
WITH offered AS (
    SELECT emp_id, project_id, nullif(duty, '') AS duty,
           min(seen_at) AS start_date, max(seen_at) AS end_date
    FROM roster_checks
    GROUP BY 1, 2, 3
)
SELECT row_number() OVER (
           ORDER BY emp_id NULLS FIRST, project_id NULLS FIRST, duty NULLS FIRST
       ) AS srg_key,
       *
FROM offered
