-- Columns: table_name string, column_name string, column_no int, type_length string,
--          null_rows bigint, max_bytes int, whole_digits int
WITH cells AS (
    SELECT 'time_entries' AS source, name, cell
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM time_entries)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'expense_claims' AS source, name, cell
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM expense_claims)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staff_snapshots' AS source, name, cell
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM staff_snapshots)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'project_snapshots' AS source, name, cell
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM project_snapshots)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'roster_checks' AS source, name, cell
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM roster_checks)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dept_snapshots' AS source, name, cell
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM dept_snapshots)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, column_no,
       if(data_type = 'DATE', 'DATE', data_type || '(' || data_length || ')') AS type_length,
       count(name) FILTER (coalesce(cell.text, '') = '') AS null_rows,
       max(strlen(nullif(cell.text, ''))::INTEGER) FILTER (cell.type = 'VARCHAR') AS max_bytes,
       max(length(regexp_extract(cell.text, '^-?0*([0-9]*)', 1))::INTEGER)
           FILTER (regexp_matches(cell.type, 'INT|DECIMAL')) AS whole_digits
FROM source_columns
LEFT JOIN cells ON source = lower(table_name) AND name = lower(column_name)
WHERE (lower(table_name), lower(column_name)) IN (
    SELECT (c.table_name, c.column_name)
    FROM information_schema.columns c
    WHERE c.table_name IN ('time_entries', 'expense_claims', 'staff_snapshots',
                           'project_snapshots', 'roster_checks', 'dept_snapshots')
)
GROUP BY ALL
