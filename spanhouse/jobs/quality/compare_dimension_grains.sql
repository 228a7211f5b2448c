-- Columns: with_dept boolean, with_title boolean, with_salary boolean, periods bigint,
--          instant_periods bigint, undated_periods bigint, largest_group bigint
WITH choices AS (
    FROM (VALUES (true), (false)) d(with_dept),
         (VALUES (true), (false)) t(with_title),
         (VALUES (true), (false)) s(with_salary)
), periods AS (
    SELECT choices.*, min(seen_at) AS start_date, max(seen_at) AS end_date, count(*) AS n
    FROM choices, staff_snapshots
    GROUP BY 1, 2, 3, emp_id, if(with_dept, dept_id, NULL),
             if(with_title, nullif(job_title, ''), NULL), if(with_salary, salary, NULL)
)
SELECT with_dept, with_title, with_salary, count(n) AS periods,
       count(n) FILTER (start_date = end_date) AS instant_periods,
       count(n) FILTER (start_date IS NULL) AS undated_periods,
       coalesce(max(n), 0) AS largest_group
FROM choices
LEFT JOIN periods USING (with_dept, with_title, with_salary)
GROUP BY ALL
