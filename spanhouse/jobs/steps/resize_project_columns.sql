-- Columns: project_id bigint, seen_at timestamp_ntz, title string, phase string, dept_id bigint,
--          budget decimal(13,0), replaces_id bigint, batch_no int
SELECT * REPLACE (nullif(title, '') AS title, budget::DECIMAL(13, 0) AS budget)
FROM project_snapshots
