-- Columns: srg_key bigint, full_date_arabic string, day_short string, month_num string,
--          month_name string, month_short string, year string, day_of_week string
WITH days AS (
    SELECT DISTINCT moment::DATE AS day
    FROM (SELECT unnest([worked_at, approved_at]) AS moment FROM time_entries)
    WHERE moment IS NOT NULL
)
SELECT row_number() OVER (ORDER BY day) AS srg_key,
       strftime(day, '%d/%m/%Y') AS full_date_arabic,
       upper(strftime(day, '%a')) AS day_short,
       strftime(day, '%m') AS month_num,
       rpad(upper(monthname(day)), 9, ' ') AS month_name,
       upper(strftime(day, '%b')) AS month_short,
       strftime(day, '%Y') AS year,
       (dayofweek(day) + 1)::VARCHAR AS day_of_week
FROM days
