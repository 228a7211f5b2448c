-- Columns: srg_key bigint, emp_id bigint, project_id bigint, duty string, seen_at timestamp_ntz
SELECT row_number() OVER (
           ORDER BY emp_id NULLS FIRST, project_id NULLS FIRST, duty NULLS FIRST,
                    seen_at NULLS FIRST
       ) AS srg_key,
       *
FROM roster_checks
