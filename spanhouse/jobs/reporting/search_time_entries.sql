-- Columns: entry_id bigint, emp_id bigint, project_id bigint, activity string,
--          hours_worked decimal(5,2), bill_rate decimal(8,2), worked_at timestamp_ntz,
--          approved_at timestamp_ntz, note string, batch_no int
SELECT * EXCLUDE (shown)
FROM (SELECT *, lower(concat_ws(' ', *COLUMNS(*))) AS shown FROM time_entries)
WHERE contains(shown, 'café') AND contains(shown, '2024-0')
