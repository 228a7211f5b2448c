-- Columns: entry_id bigint, month_short string
SELECT entry_id, upper(strftime(worked_at, '%b')) AS month_short FROM time_entries
