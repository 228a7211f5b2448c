-- Columns: srg_key bigint, emp_id bigint, full_name string, job_title string,
--          start_date timestamp_ntz, end_date timestamp_ntz, attempt int
-- Without srg_key, which is handed out in no set order.
WITH chosen AS (
    FROM (VALUES (1, 20, 60), (2, 200, 12), (3, 80, 24), (4, 200, 60)) sizes(attempt, units, bytes)
    WHERE NOT EXISTS (
        FROM staff_snapshots
        WHERE length(regexp_replace(full_name, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > units
           OR strlen(job_title) > bytes
    )
    ORDER BY attempt
    LIMIT 1
)
SELECT emp_id, nullif(full_name, '') AS full_name,
       nullif(job_title, '') || repeat(' ', bytes - strlen(job_title)) AS job_title,
       min(seen_at) AS start_date, max(seen_at) AS end_date, attempt
FROM staff_snapshots, chosen
GROUP BY 1, 2, 3, attempt
