-- Columns: emp_id bigint, seen_at timestamp_ntz, states bigint, source_rows bigint,
--          differing string
SELECT emp_id, seen_at,
       count(DISTINCT row(full_name, dept_id, job_title, grade_text, salary, manager_id)) AS states,
       count(*) AS source_rows,
       concat_ws(
           ',',
           if(count(DISTINCT [full_name]) > 1, 'full_name', NULL),
           if(count(DISTINCT [dept_id]) > 1, 'dept_id', NULL),
           if(count(DISTINCT [job_title]) > 1, 'job_title', NULL),
           if(count(DISTINCT [grade_text]) > 1, 'grade_text', NULL),
           if(count(DISTINCT [salary]) > 1, 'salary', NULL),
           if(count(DISTINCT [manager_id]) > 1, 'manager_id', NULL)
       ) AS differing
FROM staff_snapshots
WHERE emp_id IS NOT NULL AND seen_at IS NOT NULL
GROUP BY 1, 2
HAVING states > 1
