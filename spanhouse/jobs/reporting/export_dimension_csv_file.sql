-- Columns: csv_record string, is_header boolean
SELECT 'SRG_KEY,EMP_ID,PROJECT_ID,DUTY,START_DATE,END_DATE' AS csv_record, true AS is_header
UNION ALL
SELECT concat(
           srg_key, ',', emp_id, ',', project_id, ',',
           if(regexp_matches(duty, '[",\r\n]'), '"' || replace(duty, '"', '""') || '"', duty),
           ',', start_date, ',', end_date
       ),
       false
FROM roster_dim
