-- Columns: emp_id bigint, manager_id bigint, top_id bigint, depth int, ending string
WITH RECURSIVE staff AS (
    SELECT emp_id, manager_id
    FROM staff_snapshots
    WHERE emp_id IS NOT NULL AND seen_at <= TIMESTAMP '2024-06-30 23:59:59'
    QUALIFY row_number() OVER (
        PARTITION BY emp_id ORDER BY seen_at DESC, batch_no DESC, manager_id DESC NULLS LAST
    ) = 1
), chains AS (
    SELECT emp_id, emp_id AS top_id, 0 AS depth,
           if(manager_id IS NULL, 'top', 'unknown_manager') AS ending
    FROM staff
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT emp_id FROM staff)
    UNION ALL
    SELECT staff.emp_id, top_id, depth + 1, ending
    FROM chains JOIN staff ON staff.manager_id = chains.emp_id
)
SELECT emp_id, manager_id, top_id, depth, coalesce(ending, 'cycle') AS ending
FROM staff
LEFT JOIN chains USING (emp_id)
