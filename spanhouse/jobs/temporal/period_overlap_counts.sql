-- Columns: srg_key bigint, emp_id bigint, same_project bigint, other_project bigint
WITH periods AS (
    FROM roster_dim WHERE start_date <= end_date
)
SELECT a.srg_key, a.emp_id,
       count(*) FILTER (a.project_id IS NOT DISTINCT FROM b.project_id) - 1 AS same_project,
       count(*) FILTER (a.project_id IS DISTINCT FROM b.project_id) AS other_project
FROM periods a
JOIN periods b ON a.emp_id = b.emp_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY 1, 2
