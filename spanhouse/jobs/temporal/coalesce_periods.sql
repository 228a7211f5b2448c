-- Columns: emp_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, merged_rows bigint,
--          gap_seconds bigint
WITH periods AS (
    FROM roster_dim WHERE emp_id IS NOT NULL AND start_date <= end_date
), openings AS (
    SELECT DISTINCT emp_id, start_date AS opens
    FROM periods p
    WHERE NOT EXISTS (
        SELECT 1 FROM periods q
        WHERE q.emp_id = p.emp_id AND q.start_date < p.start_date AND q.end_date >= p.start_date
    )
)
SELECT p.emp_id, opens AS start_date, max(p.end_date) AS end_date, count(*) AS merged_rows,
       date_diff('second', lag(max(p.end_date)) OVER (PARTITION BY p.emp_id ORDER BY opens), opens)
           AS gap_seconds
FROM periods p
ASOF JOIN openings o ON p.emp_id = o.emp_id AND p.start_date >= opens
GROUP BY p.emp_id, opens
