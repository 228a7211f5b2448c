-- Columns: work_month date, dept_id bigint, hours_as_was decimal(18,2), hours_as_is decimal(18,2)
WITH winners AS (
    FROM staff_snapshots
    WHERE emp_id IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, seen_at
        ORDER BY batch_no DESC, dept_id DESC NULLS LAST
    ) = 1
), present AS (
    FROM winners QUALIFY seen_at = max(seen_at) OVER (PARTITION BY emp_id)
), views AS (
    SELECT worked_at, unnest([w.dept_id, p.dept_id]) AS dept_id,
           unnest([hours_worked, 0]) AS as_was, unnest([0, hours_worked]) AS as_is
    FROM time_entries e
    ASOF LEFT JOIN winners w ON e.emp_id = w.emp_id AND worked_at >= w.seen_at
    LEFT JOIN present p ON e.emp_id = p.emp_id
    WHERE worked_at IS NOT NULL AND hours_worked IS NOT NULL
)
SELECT date_trunc('month', worked_at)::DATE AS work_month, dept_id,
       sum(as_was)::DECIMAL(18, 2) AS hours_as_was, sum(as_is)::DECIMAL(18, 2) AS hours_as_is
FROM views
GROUP BY 1, 2
