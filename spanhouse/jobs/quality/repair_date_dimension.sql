-- Columns: srg_key bigint, full_date_arabic string, day_short string, month_num string,
--          month_name string, month_short string, year string, day_of_week string, copies bigint
WITH days AS (
    SELECT try_strptime(full_date_arabic, '%d/%m/%Y') AS day,
           min(srg_key) AS srg_key, count(*) AS copies
    FROM stored_dates
    WHERE regexp_full_match(full_date_arabic, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    GROUP BY full_date_arabic
)
SELECT srg_key,
       strftime(day, '%d/%m/%Y') AS full_date_arabic,
       upper(strftime(day, '%a')) AS day_short,
       strftime(day, '%m') AS month_num,
       rpad(upper(monthname(day)), 9, ' ') AS month_name,
       upper(strftime(day, '%b')) AS month_short,
       strftime(day, '%Y') AS year,
       (dayofweek(day) + 1)::VARCHAR AS day_of_week,
       copies
FROM days
WHERE day >= DATE '0001-01-01'
