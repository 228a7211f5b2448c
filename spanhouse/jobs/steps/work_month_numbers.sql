-- Columns: entry_id bigint, month_num string
SELECT entry_id, strftime(worked_at, '%m') AS month_num FROM time_entries
