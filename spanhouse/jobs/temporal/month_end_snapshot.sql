-- Columns: month_end date, dept_id bigint, headcount bigint, payroll decimal(20,2)
WITH months AS (
    SELECT last_day(unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)))
        AS month_end
), snapshots AS (
    SELECT *, last_day(max(seen_at) OVER (PARTITION BY emp_id)) AS final_month
    FROM staff_snapshots
    WHERE emp_id IS NOT NULL AND seen_at IS NOT NULL
), states AS (
    SELECT month_end, dept_id, salary
    FROM months
    JOIN snapshots ON month_end BETWEEN seen_at::DATE AND final_month
    QUALIFY row_number() OVER (
        PARTITION BY emp_id, month_end
        ORDER BY seen_at DESC, batch_no DESC, dept_id DESC NULLS LAST, salary DESC NULLS LAST
    ) = 1
)
SELECT month_end, dept_id, count(*) AS headcount,
       coalesce(sum(salary), 0)::DECIMAL(20, 2) AS payroll
FROM states
GROUP BY 1, 2
