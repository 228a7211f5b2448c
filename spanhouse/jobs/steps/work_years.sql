-- Columns: entry_id bigint, year_text string
SELECT entry_id, strftime(worked_at, '%Y') AS year_text FROM time_entries
