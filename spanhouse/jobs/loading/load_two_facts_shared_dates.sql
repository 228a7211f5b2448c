-- Columns: srg_key bigint, full_date_arabic string, day_short string, month_num string,
--          month_name string, month_short string, year string, day_of_week string, added_by int
WITH moments AS (
    SELECT unnest([filed_at, paid_at]) AS moment, 1 AS fact FROM expense_claims
    UNION ALL
    SELECT unnest([worked_at, approved_at]), 2 FROM time_entries
), days AS (
    SELECT moment::DATE AS day, min(fact) AS added_by
    FROM moments
    WHERE moment IS NOT NULL
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY added_by, day) AS srg_key,
       strftime(day, '%d/%m/%Y') AS full_date_arabic,
       upper(strftime(day, '%a')) AS day_short,
       strftime(day, '%m') AS month_num,
       rpad(upper(monthname(day)), 9, ' ') AS month_name,
       upper(strftime(day, '%b')) AS month_short,
       strftime(day, '%Y') AS year,
       (dayofweek(day) + 1)::VARCHAR AS day_of_week,
       added_by
FROM days
