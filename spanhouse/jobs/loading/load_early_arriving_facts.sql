-- Columns: srg_key bigint, emp_id bigint, start_date timestamp_ntz, end_date timestamp_ntz,
--          added_by int, known_from int, entry_rows bigint, early_rows bigint
-- Without srg_key, which is handed out in no set order.
WITH seen AS (
    SELECT emp_id, min(seen_at) AS start_date, max(seen_at) AS end_date, min(batch_no) AS known_from
    FROM staff_snapshots
    GROUP BY 1
)
SELECT emp_id, start_date, end_date, least(known_from, min(batch_no)) AS added_by, known_from,
       count(batch_no) AS entry_rows,
       count(batch_no) FILTER (known_from IS NULL OR batch_no < known_from) AS early_rows
FROM seen FULL JOIN time_entries USING (emp_id)
WHERE emp_id IS NOT NULL
GROUP BY emp_id, start_date, end_date, known_from
