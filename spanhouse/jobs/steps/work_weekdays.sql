-- Columns: entry_id bigint, day_short string
SELECT entry_id, upper(strftime(worked_at, '%a')) AS day_short FROM time_entries
