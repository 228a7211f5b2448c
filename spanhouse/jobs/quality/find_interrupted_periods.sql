-- Columns: emp_id bigint, dept_id bigint, start_date timestamp_ntz, end_date timestamp_ntz,
--          interruptions bigint, first_interruption timestamp_ntz, last_interruption timestamp_ntz
WITH periods AS (
    SELECT emp_id, dept_id, min(seen_at) AS start_date, max(seen_at) AS end_date
    FROM staff_snapshots
    GROUP BY 1, 2
)
SELECT p.*, count(DISTINCT seen_at) AS interruptions,
       min(seen_at) AS first_interruption, max(seen_at) AS last_interruption
FROM periods p
JOIN staff_snapshots s
    ON s.emp_id = p.emp_id AND s.dept_id IS DISTINCT FROM p.dept_id
    AND start_date < seen_at AND seen_at < end_date
GROUP BY ALL
