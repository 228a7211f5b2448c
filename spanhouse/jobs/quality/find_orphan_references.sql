-- Columns: column_name string, ref_id bigint, problem string, entry_rows bigint
WITH used AS (
    SELECT unnest(['emp_id', 'project_id']) AS column_name,
           unnest([emp_id, project_id]) AS ref_id, worked_at
    FROM time_entries
), known AS (
    SELECT 'emp_id' AS name, emp_id AS id, min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM staff_snapshots GROUP BY 2
    UNION ALL
    SELECT 'project_id', project_id, min(seen_at), max(seen_at) FROM project_snapshots GROUP BY 2
)
SELECT column_name, ref_id,
       CASE WHEN id IS NULL THEN 'unknown'
            WHEN worked_at < first_seen THEN 'before'
            WHEN worked_at > last_seen THEN 'after'
       END AS problem,
       count(*) AS entry_rows
FROM used
LEFT JOIN known ON name = column_name AND id = ref_id
WHERE ref_id IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
