-- Columns: srg_key bigint, project_no bigint, start_date timestamp_ntz, end_date timestamp_ntz,
--          phase string, dept_id bigint, added_by int
-- Without srg_key, which is handed out in no set order.
WITH offered AS (
    SELECT project_id AS project_no, nullif(phase, '') AS phase, dept_id, load_no,
           min(seen_at) AS start_date, max(seen_at) AS end_date
    FROM project_snapshots
    JOIN (SELECT DISTINCT batch_no AS load_no FROM project_snapshots) ON batch_no <= load_no
    GROUP BY 1, 2, 3, 4
)
SELECT project_no, start_date, end_date, phase, dept_id, min(load_no) AS added_by
FROM offered
GROUP BY ALL
