-- Columns: srg_key bigint, entry_id bigint, emp_id bigint, project_id bigint, activity string,
--          hours_worked decimal(5,2), worked_at timestamp_ntz, is_new boolean
-- Without srg_key, which is handed out in no set order.
WITH entries AS (
    SELECT entry_id, emp_id, project_id, nullif(activity, '') AS activity, hours_worked, worked_at,
           batch_no = max(batch_no) OVER () AS is_new
    FROM time_entries
)
FROM entries
QUALIFY NOT is_new OR bool_and(is_new) OVER (
    PARTITION BY entry_id, emp_id, project_id, activity, hours_worked, worked_at
)
