-- Columns: srg_key bigint, emp_id bigint, project_id bigint, duty string, start_date timestamp_ntz,
--          end_date timestamp_ntz
SELECT * REPLACE (nullif(duty, '') AS duty) FROM roster_dim
