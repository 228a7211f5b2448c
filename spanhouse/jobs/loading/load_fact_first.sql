-- Columns: srg_key bigint, entry_no bigint, employee_id bigint, project_code string, task string,
--          effort decimal(5,1), worked_at timestamp_ntz, approved_at timestamp_ntz
-- Without srg_key, which is handed out in no set order.
SELECT entry_id AS entry_no, emp_id AS employee_id, project_id::VARCHAR AS project_code,
       nullif(activity, '') AS task, hours_worked::DECIMAL(5, 1) AS effort, worked_at, approved_at
FROM time_entries
