-- Columns: entry_id bigint, emp_id bigint, project_id bigint, worked_at timestamp_ntz,
--          hours_worked decimal(5,2), roster_key bigint, candidates bigint
WITH links AS (
    SELECT emp_id, project_id, worked_at, max(srg_key) AS roster_key, count(*) AS n
    FROM (SELECT DISTINCT emp_id, project_id, worked_at FROM time_entries)
    JOIN roster_dim USING (emp_id, project_id)
    WHERE worked_at BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT entry_id, emp_id, project_id, worked_at, hours_worked, roster_key,
       coalesce(n, 0) AS candidates
FROM time_entries
LEFT JOIN links USING (emp_id, project_id, worked_at)
