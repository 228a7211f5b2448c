-- Columns: emp_id bigint, dept_id bigint, start_date timestamp_ntz, end_date timestamp_ntz,
--          entry_rows bigint, total_hours decimal(18,2), days_worked bigint
WITH periods AS (
    SELECT emp_id, dept_id, min(seen_at) AS start_date, max(seen_at) AS end_date
    FROM staff_snapshots
    WHERE emp_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT p.*, count(entry_id) AS entry_rows,
       coalesce(sum(hours_worked), 0)::DECIMAL(18, 2) AS total_hours,
       count(DISTINCT worked_at::DATE) AS days_worked
FROM periods p
LEFT JOIN time_entries e ON e.emp_id = p.emp_id AND worked_at BETWEEN start_date AND end_date
GROUP BY ALL
