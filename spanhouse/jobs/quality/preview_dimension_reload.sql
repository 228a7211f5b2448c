-- Columns: emp_id bigint, project_id bigint, duty string, old_start timestamp_ntz,
--          old_end timestamp_ntz, new_start timestamp_ntz, new_end timestamp_ntz, verdict string
WITH offered AS (
    SELECT emp_id, project_id, nullif(duty, '') AS duty,
           min(seen_at) AS start_date, max(seen_at) AS end_date
    FROM roster_checks
    GROUP BY 1, 2, 3
), stored AS (
    FROM roster_dim QUALIFY srg_key = max(srg_key) OVER (PARTITION BY emp_id, project_id, duty)
)
SELECT coalesce(d.emp_id, o.emp_id) AS emp_id, coalesce(d.project_id, o.project_id) AS project_id,
       coalesce(d.duty, o.duty) AS duty, d.start_date AS old_start, d.end_date AS old_end,
       o.start_date AS new_start, o.end_date AS new_end,
       CASE WHEN srg_key IS NULL THEN 'new'
            WHEN is_offered IS NULL THEN 'gone'
            WHEN old_start IS NOT DISTINCT FROM new_start
                AND old_end IS NOT DISTINCT FROM new_end THEN 'same'
            WHEN old_start IS NULL OR old_end IS NULL OR new_start IS NULL THEN 'undated'
            WHEN new_start <= old_start AND new_end >= old_end THEN 'grown'
            WHEN new_start >= old_start AND new_end <= old_end THEN 'shrunk'
            ELSE 'moved'
       END AS verdict
FROM stored d
FULL JOIN (SELECT *, true AS is_offered FROM offered) o
    ON d.emp_id IS NOT DISTINCT FROM o.emp_id
    AND d.project_id IS NOT DISTINCT FROM o.project_id
    AND d.duty IS NOT DISTINCT FROM o.duty
