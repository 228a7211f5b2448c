-- Columns: srg_key bigint, project_id bigint, start_date timestamp_ntz, end_date timestamp_ntz,
--          approved_day string
-- Without srg_key, which is handed out in no set order.
SELECT project_id, min(worked_at) AS start_date, max(worked_at) AS end_date,
       upper(strftime(approved_at, '%d-%b-%y')) AS approved_day
FROM time_entries
GROUP BY ALL
