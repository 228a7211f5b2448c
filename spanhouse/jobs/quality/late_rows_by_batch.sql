-- Columns: batch_no int, batch_rows bigint, high_mark timestamp_ntz, repeated_rows bigint,
--          undated_rows bigint, late_rows bigint, max_late_seconds bigint
WITH marks AS (
    SELECT batch_no,
           (SELECT max(worked_at) FROM time_entries e WHERE e.batch_no < b.batch_no) AS high_mark
    FROM (SELECT DISTINCT batch_no FROM time_entries) b
), entries AS (
    SELECT batch_no, worked_at, batch_no > min(batch_no) OVER (
        PARTITION BY entry_id, emp_id, project_id, activity, hours_worked, bill_rate,
                     worked_at, approved_at, note
    ) AS repeats
    FROM time_entries
)
SELECT batch_no, count(*) AS batch_rows, high_mark,
       count(*) FILTER (repeats) AS repeated_rows,
       count(*) FILTER (NOT repeats AND worked_at IS NULL) AS undated_rows,
       count(*) FILTER (NOT repeats AND worked_at <= high_mark) AS late_rows,
       max(date_diff('second', worked_at, high_mark))
           FILTER (NOT repeats AND worked_at <= high_mark) AS max_late_seconds
FROM entries
JOIN marks USING (batch_no)
GROUP BY batch_no, high_mark
