-- Columns: project_id bigint, seen_at timestamp_ntz, title string, phase string, dept_id bigint,
--          budget decimal(14,2), replaces_id bigint, batch_no int
SELECT * FROM project_snapshots
