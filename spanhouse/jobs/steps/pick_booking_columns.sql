-- Columns: emp_id bigint, hours_worked decimal(5,2), worked_at timestamp_ntz
SELECT emp_id, hours_worked, worked_at FROM time_entries
