-- Columns: emp_id bigint, old_dept bigint, old_salary decimal(10,2), new_dept bigint,
--          new_salary decimal(10,2), verdict string
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY emp_id
        ORDER BY seen_at DESC, batch_no DESC, dept_id DESC NULLS LAST, salary DESC NULLS LAST
    ) AS place
    FROM staff_snapshots
    WHERE emp_id IS NOT NULL AND seen_at <= TIMESTAMP '2023-06-30 23:59:59'
), known_first AS (
    FROM ranked
    WHERE batch_no = (SELECT min(batch_no) FROM staff_snapshots)
    QUALIFY place = min(place) OVER (PARTITION BY emp_id)
)
SELECT emp_id, o.dept_id AS old_dept, o.salary AS old_salary,
       n.dept_id AS new_dept, n.salary AS new_salary,
       if(o.place IS NULL, 'added', 'changed') AS verdict
FROM ranked n
LEFT JOIN known_first o USING (emp_id)
WHERE n.place = 1 AND (
    o.place IS NULL OR old_dept IS DISTINCT FROM new_dept OR old_salary IS DISTINCT FROM new_salary
)
