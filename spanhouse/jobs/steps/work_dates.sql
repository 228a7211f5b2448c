-- Columns: entry_id bigint, full_date_arabic string
SELECT entry_id, strftime(worked_at, '%d/%m/%Y') AS full_date_arabic FROM time_entries
