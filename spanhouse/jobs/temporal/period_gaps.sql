-- Columns: project_id bigint, gap_start timestamp_ntz, gap_end timestamp_ntz, gap_seconds bigint
WITH lives AS (
    SELECT project_id, min(seen_at) AS born, max(seen_at) AS last_seen
    FROM project_snapshots
    WHERE project_id IS NOT NULL
    GROUP BY 1
), periods AS (
    FROM roster_dim WHERE start_date <= end_date
), bounds AS (
    SELECT project_id, unnest([born, last_seen]) AS bound FROM lives
    UNION
    SELECT project_id, unnest([start_date, end_date]) FROM periods
), pieces AS (
    SELECT project_id, bound AS gap_start,
           lead(bound) OVER (PARTITION BY project_id ORDER BY bound) AS gap_end
    FROM bounds
    JOIN lives USING (project_id)
    WHERE bound BETWEEN born AND last_seen
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM pieces g
WHERE gap_end IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM periods p
    WHERE p.project_id = g.project_id AND start_date <= gap_start AND gap_end <= end_date
)
