-- Columns: dept_id bigint, own_hours decimal(18,2), tree_depts bigint, tree_hours decimal(18,2)
WITH RECURSIVE owners AS (
    SELECT project_id, dept_id
    FROM project_snapshots
    WHERE project_id IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id ORDER BY seen_at DESC, dept_id DESC NULLS LAST
    ) = 1
), departments AS (
    SELECT dept_id, parent_id
    FROM dept_snapshots
    WHERE dept_id IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dept_id ORDER BY seen_at DESC, parent_id DESC NULLS LAST
    ) = 1
), hours AS (
    SELECT dept_id AS member, coalesce(sum(hours_worked), 0) AS booked
    FROM departments
    LEFT JOIN owners USING (dept_id)
    LEFT JOIN time_entries USING (project_id)
    GROUP BY 1
), trees AS (
    SELECT dept_id, dept_id AS member FROM departments
    UNION
    SELECT trees.dept_id, below.dept_id FROM trees JOIN departments below ON parent_id = member
)
SELECT dept_id, (sum(booked) FILTER (member = dept_id))::DECIMAL(18, 2) AS own_hours,
       count(*) AS tree_depts, sum(booked)::DECIMAL(18, 2) AS tree_hours
FROM trees
JOIN hours USING (member)
GROUP BY 1
