-- Columns: row_no bigint, entry_id bigint, emp_id bigint, project_id bigint, activity string,
--          hours_worked decimal(5,2), bill_rate decimal(8,2), worked_at timestamp_ntz,
--          approved_at timestamp_ntz, note string, batch_no int
SELECT row_number() OVER (
           ORDER BY bill_rate DESC NULLS LAST, entry_id NULLS FIRST, emp_id NULLS FIRST,
                    project_id NULLS FIRST, activity NULLS FIRST, hours_worked NULLS FIRST,
                    worked_at NULLS FIRST, approved_at NULLS FIRST, note NULLS FIRST,
                    batch_no NULLS FIRST
       ) AS row_no,
       *
FROM time_entries
QUALIFY row_no BETWEEN 21 AND 30
