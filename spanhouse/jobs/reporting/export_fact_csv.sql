-- Columns: srg_key bigint, entry_id bigint, emp_id bigint, project_id bigint, activity string,
--          hours_worked decimal(5,2), bill_rate decimal(8,2), worked_at timestamp_ntz,
--          approved_at timestamp_ntz, note string
-- Without srg_key, which is handed out in no set order.
SELECT * EXCLUDE (batch_no) REPLACE (nullif(activity, '') AS activity, nullif(note, '') AS note)
FROM time_entries
