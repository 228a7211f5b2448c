-- Columns: srg_key bigint, employee_id bigint, dept_code string, job string, pay decimal(9,0),
--          start_date timestamp_ntz, end_date timestamp_ntz
-- Without srg_key, which is handed out in no set order.
SELECT emp_id AS employee_id, dept_id::VARCHAR AS dept_code, nullif(job_title, '') AS job,
       salary::DECIMAL(9, 0) AS pay, min(seen_at) AS start_date, max(seen_at) AS end_date
FROM staff_snapshots
GROUP BY 1, 2, 3, 4
