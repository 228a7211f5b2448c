-- Columns: report_id bigint, full_name string, dept_id bigint, job_title string, grade_text string,
--          salary decimal(10,2), fte double, emp_id bigint, seen_at timestamp_ntz, batch_no int
SELECT * RENAME (emp_id AS report_id, manager_id AS emp_id) FROM staff_snapshots
