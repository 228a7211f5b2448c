-- Columns: srg_key bigint, emp_id bigint, project_id bigint, start_date timestamp_ntz,
--          end_date timestamp_ntz
WITH rostered AS (
    SELECT emp_id, project_id, min(seen_at) AS start_date, max(seen_at) AS end_date
    FROM roster_checks
    GROUP BY 1, 2
), booked AS (
    SELECT emp_id, project_id, min(worked_at), max(worked_at) FROM time_entries GROUP BY 1, 2
), loads AS (
    SELECT 1 AS load_no, * FROM rostered
    UNION ALL
    SELECT 2, * FROM (FROM booked EXCEPT FROM rostered)
)
SELECT row_number() OVER (ORDER BY load_no, emp_id NULLS FIRST, project_id NULLS FIRST) AS srg_key,
       * EXCLUDE (load_no)
FROM loads
