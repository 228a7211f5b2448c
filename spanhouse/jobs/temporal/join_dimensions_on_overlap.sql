-- Columns: srg_key bigint, phase string, emp_id bigint, project_id bigint,
--          start_date timestamp_ntz, end_date timestamp_ntz
WITH phases AS (
    SELECT project_id, nullif(phase, '') AS phase, min(seen_at) AS began, max(seen_at) AS ended
    FROM project_snapshots
    GROUP BY 1, 2
)
SELECT srg_key, phase, emp_id, project_id,
       greatest(r.start_date, began) AS start_date, least(r.end_date, ended) AS end_date
FROM roster_dim r
JOIN phases USING (project_id)
WHERE r.start_date <= r.end_date AND r.start_date <= ended AND began <= r.end_date
