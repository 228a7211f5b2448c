-- Columns: srg_key bigint, emp_id bigint, project_id bigint, cut_start timestamp_ntz,
--          cut_end timestamp_ntz, cut_seconds bigint, placement string
SELECT srg_key, emp_id, project_id,
       greatest(start_date, opens) AS cut_start, least(end_date, closes) AS cut_end,
       date_diff('second', cut_start, cut_end) AS cut_seconds,
       CASE WHEN start_date < opens AND end_date > closes THEN 'spans'
            WHEN start_date < opens THEN 'enters'
            WHEN end_date > closes THEN 'leaves'
            ELSE 'inside'
       END AS placement
FROM roster_dim,
     (SELECT TIMESTAMP '2023-04-03 09:00:00' AS opens, TIMESTAMP '2023-09-29 09:00:00' AS closes)
WHERE start_date <= end_date AND cut_start <= cut_end
