-- Columns: row_no bigint, activity string, hours_worked decimal(5,2), worked_at timestamp_ntz,
--          entry_id bigint
SELECT row_number() OVER (
           ORDER BY activity NULLS FIRST, hours_worked DESC NULLS LAST,
                    worked_at NULLS FIRST, entry_id
       ) AS row_no,
       activity, hours_worked, worked_at, entry_id
FROM time_entries
