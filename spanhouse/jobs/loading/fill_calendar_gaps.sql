-- Columns: calendar_day date, full_date_arabic string, day_short string, month_num string,
--          month_name string, month_short string, year string, day_of_week string,
--          worked_rows bigint, approved_rows bigint
WITH observed AS (
    SELECT DISTINCT moment::DATE AS day
    FROM (SELECT unnest([worked_at, approved_at]) AS moment FROM time_entries)
    WHERE moment IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM observed
), worked AS (
    SELECT worked_at::DATE AS day, count(*) AS n FROM time_entries GROUP BY 1
), approved AS (
    SELECT approved_at::DATE AS day, count(*) AS n FROM time_entries GROUP BY 1
)
SELECT day AS calendar_day,
       strftime(day, '%d/%m/%Y') AS full_date_arabic,
       upper(strftime(day, '%a')) AS day_short,
       strftime(day, '%m') AS month_num,
       rpad(upper(monthname(day)), 9, ' ') AS month_name,
       upper(strftime(day, '%b')) AS month_short,
       strftime(day, '%Y') AS year,
       (dayofweek(day) + 1)::VARCHAR AS day_of_week,
       coalesce(worked.n, 0) AS worked_rows,
       coalesce(approved.n, 0) AS approved_rows
FROM calendar
LEFT JOIN worked USING (day)
LEFT JOIN approved USING (day)
