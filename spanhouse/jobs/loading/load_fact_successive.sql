-- Columns: srg_key bigint, emp_id bigint, project_id bigint, effort decimal(4,0),
--          worked_at timestamp_ntz, added_by int
-- Without srg_key, which is handed out in no set order.
SELECT emp_id, project_id, hours_worked::DECIMAL(4, 0) AS effort, worked_at, batch_no AS added_by
FROM time_entries
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY emp_id, project_id, effort, worked_at)
