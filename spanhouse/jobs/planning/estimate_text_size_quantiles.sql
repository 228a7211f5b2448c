-- Columns: column_name string, per_mille int, filled_rows bigint, max_bytes int, size_bytes int
WITH sizes AS (
    SELECT 'note' AS column_name, list(strlen(note)::INTEGER) AS lengths
    FROM time_entries WHERE note <> ''
    UNION ALL
    SELECT 'memo', list(strlen(memo)::INTEGER) FROM expense_claims WHERE memo <> ''
    UNION ALL
    SELECT 'full_name', list(strlen(full_name)::INTEGER) FROM staff_snapshots WHERE full_name <> ''
)
SELECT column_name, per_mille, coalesce(len(lengths), 0) AS filled_rows,
       list_max(lengths) AS max_bytes,
       list_sort(lengths)[ceil(filled_rows * per_mille / 1000)::BIGINT] AS size_bytes
FROM sizes, (VALUES (500), (900), (990), (999)) asked(per_mille)
