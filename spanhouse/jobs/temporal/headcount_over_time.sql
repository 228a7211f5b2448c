-- Columns: project_id bigint, first_day date, last_day date, headcount bigint
WITH covered AS (
    SELECT project_id, emp_id,
           unnest(generate_series(start_date::DATE, end_date::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM roster_dim
    WHERE emp_id IS NOT NULL AND project_id IS NOT NULL AND start_date <= end_date
), daily AS (
    SELECT project_id, day, count(DISTINCT emp_id) AS headcount FROM covered GROUP BY 1, 2
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY project_id, headcount ORDER BY day))::INTEGER
        AS run
    FROM daily
)
SELECT project_id, min(day) AS first_day, max(day) AS last_day, headcount
FROM runs
GROUP BY project_id, headcount, run
