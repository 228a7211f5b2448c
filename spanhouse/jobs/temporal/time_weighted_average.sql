-- Columns: emp_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, sightings bigint,
--          mean_salary double
WITH winners AS (
    FROM staff_snapshots
    WHERE emp_id IS NOT NULL AND seen_at IS NOT NULL AND salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id, seen_at ORDER BY batch_no DESC, salary DESC) = 1
), spans AS (
    SELECT *, date_diff('second', seen_at, lead(seen_at) OVER life) AS held
    FROM winners
    WINDOW life AS (PARTITION BY emp_id ORDER BY seen_at)
)
SELECT emp_id, min(seen_at) AS start_date, max(seen_at) AS end_date, count(*) AS sightings,
       coalesce(sum(salary * held)::DOUBLE / sum(held), max(salary)::DOUBLE) AS mean_salary
FROM spans
GROUP BY 1
