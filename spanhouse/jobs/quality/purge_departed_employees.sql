-- Columns: table_name string, srg_key bigint, emp_id bigint
WITH owned AS (
    SELECT 'roster_dim' AS table_name, srg_key, emp_id FROM roster_dim
    UNION ALL
    SELECT 'claim_fact', srg_key, employee_id FROM claim_fact
    UNION ALL
    SELECT 'shift_fact', s.srg_key, emp_id
    FROM shift_fact s LEFT JOIN roster_dim d ON d.srg_key = roster_key
), departed AS (
    SELECT emp_id FROM staff_snapshots GROUP BY 1 HAVING max(seen_at) < TIMESTAMP '2024-01-01'
)
FROM owned ANTI JOIN departed USING (emp_id)
