-- Columns: work_month date, versions bigint, superseded_versions bigint, corrected_bookings bigint,
--          counted_hours decimal(18,2), current_hours decimal(18,2), surplus_hours decimal(18,2)
WITH versions AS (
    SELECT entry_id, worked_at, hours_worked, row_number() OVER (
        PARTITION BY entry_id
        ORDER BY min(batch_no) DESC, approved_at DESC NULLS LAST, hours_worked DESC NULLS LAST,
                 worked_at DESC NULLS LAST
    ) > 1 AS superseded
    FROM time_entries
    GROUP BY entry_id, worked_at, approved_at, hours_worked
)
SELECT date_trunc('month', worked_at)::DATE AS work_month, count(*) AS versions,
       count(*) FILTER (superseded) AS superseded_versions,
       count(DISTINCT entry_id) FILTER (superseded) AS corrected_bookings,
       coalesce(sum(hours_worked), 0) AS counted_hours,
       coalesce(sum(hours_worked) FILTER (NOT superseded), 0) AS current_hours,
       coalesce(sum(hours_worked) FILTER (superseded), 0) AS surplus_hours
FROM versions
GROUP BY 1
