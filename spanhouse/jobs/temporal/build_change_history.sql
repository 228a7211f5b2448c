-- Columns: emp_id bigint, version_no bigint, dept_id bigint, job_title string,
--          valid_from timestamp_ntz, last_seen timestamp_ntz, valid_to timestamp_ntz,
--          is_current boolean
WITH winners AS (
    SELECT emp_id, seen_at, dept_id, nullif(job_title, '') AS job
    FROM staff_snapshots
    WHERE emp_id IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, seen_at
        ORDER BY batch_no DESC, dept_id DESC NULLS LAST, job DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT *, lag(seen_at) OVER life IS NULL
              OR dept_id IS DISTINCT FROM lag(dept_id) OVER life
              OR job IS DISTINCT FROM lag(job) OVER life AS starts_run
    FROM winners
    WINDOW life AS (PARTITION BY emp_id ORDER BY seen_at)
), runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY emp_id ORDER BY seen_at) AS version_no
    FROM changes
)
SELECT emp_id, version_no, dept_id, job AS job_title,
       min(seen_at) AS valid_from, max(seen_at) AS last_seen,
       lead(valid_from) OVER (PARTITION BY emp_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current
FROM runs
GROUP BY 1, 2, 3, 4
