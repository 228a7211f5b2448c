-- Columns: entry_id bigint, emp_id bigint, worked_at timestamp_ntz, seen_at timestamp_ntz,
--          dept_id bigint, salary decimal(10,2)
WITH winners AS (
    FROM staff_snapshots
    WHERE emp_id IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, seen_at
        ORDER BY batch_no DESC, dept_id DESC NULLS LAST, salary DESC NULLS LAST
    ) = 1
)
SELECT entry_id, e.emp_id, worked_at, seen_at, dept_id, salary
FROM time_entries e
ASOF LEFT JOIN winners w ON e.emp_id = w.emp_id AND worked_at >= seen_at
