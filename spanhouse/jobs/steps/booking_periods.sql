-- Columns: emp_id bigint, project_id bigint, start_date timestamp_ntz, end_date timestamp_ntz
SELECT emp_id, project_id, min(worked_at) AS start_date, max(worked_at) AS end_date
FROM time_entries
GROUP BY 1, 2
