-- Columns: srg_key bigint, emp_id bigint, project_id bigint, start_date timestamp_ntz,
--          end_date timestamp_ntz, merged_rows bigint, first_old_key bigint
-- Without srg_key, which is handed out in no set order.
SELECT emp_id, project_id, min(start_date) AS start_date, max(end_date) AS end_date,
       count(*) AS merged_rows, min(srg_key) AS first_old_key
FROM roster_dim
GROUP BY 1, 2
