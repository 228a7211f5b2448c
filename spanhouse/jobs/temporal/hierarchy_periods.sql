-- Columns: emp_id bigint, ancestor_id bigint, start_date timestamp_ntz, end_date timestamp_ntz,
--          depth int
-- A chain stops when it returns to a manager and period that it has passed before.
WITH RECURSIVE links AS (
    SELECT emp_id, manager_id, min(seen_at) AS began, max(seen_at) AS ended
    FROM staff_snapshots
    WHERE emp_id IS NOT NULL AND manager_id IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY 1, 2
), chains AS (
    SELECT emp_id, {'id': manager_id, 'began': began, 'ended': ended} AS head, [head] AS passed
    FROM links
    UNION ALL
    SELECT c.emp_id,
           {'id': l.manager_id, 'began': greatest(c.head.began, l.began),
            'ended': least(c.head.ended, l.ended)} AS onward,
           list_append(passed, onward)
    FROM chains c
    JOIN links l ON l.emp_id = c.head.id
    WHERE l.began <= c.head.ended AND c.head.began <= l.ended AND NOT list_contains(passed, onward)
)
SELECT emp_id, head.id AS ancestor_id, head.began AS start_date, head.ended AS end_date,
       min(len(passed))::INTEGER AS depth
FROM chains
WHERE emp_id <> head.id
GROUP BY ALL
