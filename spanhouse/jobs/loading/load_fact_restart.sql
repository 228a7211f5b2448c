-- Columns: srg_key bigint, entry_id bigint, emp_id bigint, hours_worked decimal(5,2),
--          worked_at timestamp_ntz, load_no int, day_rows bigint
-- Without srg_key, which is handed out in no set order.
WITH entries AS (
    SELECT entry_id, emp_id, hours_worked, worked_at,
           CASE WHEN batch_no = min(batch_no) OVER () THEN 1 ELSE 2 END AS load_no
    FROM time_entries
)
SELECT *, (worked_at IS NOT NULL)::BIGINT AS day_rows
FROM entries
QUALIFY load_no = min(load_no) OVER (PARTITION BY entry_id, emp_id, hours_worked, worked_at)
