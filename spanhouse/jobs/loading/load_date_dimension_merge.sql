-- Columns: srg_key bigint, full_date_arabic string, day_short string, month_num string,
--          month_name string, month_short string, year string, day_of_week string, is_new boolean
WITH days AS (
    SELECT DISTINCT moment::DATE AS day
    FROM (SELECT unnest([spent_on, filed_at, paid_at]) AS moment FROM expense_claims)
    WHERE moment IS NOT NULL
)
SELECT *, false AS is_new FROM stored_dates
UNION ALL
SELECT (SELECT coalesce(max(srg_key), 0) FROM stored_dates) + row_number() OVER (ORDER BY day),
       strftime(day, '%d/%m/%Y') AS full_date_arabic,
       upper(strftime(day, '%a')) AS day_short,
       strftime(day, '%m') AS month_num,
       rpad(upper(monthname(day)), 9, ' ') AS month_name,
       upper(strftime(day, '%b')) AS month_short,
       strftime(day, '%Y') AS year,
       (dayofweek(day) + 1)::VARCHAR AS day_of_week,
       true
FROM days
WHERE NOT EXISTS (
    SELECT 1 FROM stored_dates s WHERE s.full_date_arabic = strftime(day, '%d/%m/%Y')
)
