-- Columns: entry_id bigint, day_of_week string
SELECT entry_id, (dayofweek(worked_at) + 1)::VARCHAR AS day_of_week FROM time_entries
