-- Columns: srg_key bigint, emp_id bigint, project_id bigint, duty string, start_date timestamp_ntz,
--          end_date timestamp_ntz, valid_rows bigint
SELECT *, count(*) OVER member AS valid_rows
FROM roster_dim
WHERE TIMESTAMP '2023-06-15 09:00:00' BETWEEN start_date AND end_date
WINDOW member AS (PARTITION BY emp_id, project_id, duty)
QUALIFY srg_key = max(srg_key) OVER member
