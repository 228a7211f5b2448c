-- Columns: grain int, year string, month_num string, day_short string, entry_rows bigint,
--          employees bigint, total_hours decimal(18,2), billed decimal(28,4)
SELECT 3 - bit_count(grouping(year, month_num, day_short))::INTEGER AS grain,
       year, month_num, day_short, count(*) AS entry_rows, count(DISTINCT emp_id) AS employees,
       coalesce(sum(hours_worked), 0)::DECIMAL(18, 2) AS total_hours,
       coalesce(sum(hours_worked * bill_rate), 0)::DECIMAL(28, 4) AS billed
FROM (
    SELECT *, strftime(worked_at, '%Y') AS year, strftime(worked_at, '%m') AS month_num,
           upper(strftime(worked_at, '%a')) AS day_short
    FROM time_entries
)
GROUP BY ROLLUP (year, month_num, day_short)
HAVING entry_rows > 0
