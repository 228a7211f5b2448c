-- Columns: entry_id bigint, batch_no int, column_name string, allowed int, needed int
WITH needs AS (
    SELECT entry_id, batch_no, 'activity' AS column_name, 8 AS allowed,
           strlen(activity)::INTEGER AS needed
    FROM time_entries
    UNION ALL
    SELECT entry_id, batch_no, 'note', 40, strlen(note)::INTEGER FROM time_entries
    UNION ALL
    SELECT entry_id, batch_no, 'hours_worked', 3, length(abs(round(hours_worked))::VARCHAR)::INTEGER
    FROM time_entries
)
SELECT * FROM needs WHERE needed > allowed
