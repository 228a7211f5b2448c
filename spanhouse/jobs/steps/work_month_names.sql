-- Columns: entry_id bigint, month_name string
SELECT entry_id, rpad(upper(monthname(worked_at)), 9, ' ') AS month_name FROM time_entries
