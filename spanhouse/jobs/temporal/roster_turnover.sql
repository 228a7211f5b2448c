-- Columns: emp_id bigint, project_id bigint, change string
WITH earlier AS (
    SELECT emp_id, project_id FROM roster_dim
    WHERE TIMESTAMP '2023-06-15 09:00:00' BETWEEN start_date AND end_date
), later AS (
    SELECT emp_id, project_id FROM roster_dim
    WHERE TIMESTAMP '2023-12-15 09:00:00' BETWEEN start_date AND end_date
)
SELECT *, 'joined' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'left' FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'stayed' FROM (FROM earlier INTERSECT FROM later)
