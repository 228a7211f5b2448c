-- Columns: project_id bigint, family_id bigint, family_size bigint, start_date timestamp_ntz,
--          end_date timestamp_ntz
WITH RECURSIVE projects AS (
    SELECT project_id, min(seen_at) AS born, max(seen_at) AS last_seen
    FROM project_snapshots
    WHERE project_id IS NOT NULL
    GROUP BY 1
), links AS (
    SELECT DISTINCT unnest([project_id, replaces_id]) AS one,
                    unnest([replaces_id, project_id]) AS other
    FROM project_snapshots
    WHERE project_id IS NOT NULL AND replaces_id IN (SELECT project_id FROM projects)
), kin AS (
    SELECT project_id, project_id AS relative FROM projects
    UNION
    SELECT project_id, other FROM kin JOIN links ON one = relative
)
SELECT project_id, family_id, count(*) OVER kindred AS family_size,
       min(born) OVER kindred AS start_date, max(last_seen) OVER kindred AS end_date
FROM (SELECT project_id, min(relative) AS family_id FROM kin GROUP BY 1)
JOIN projects USING (project_id)
WINDOW kindred AS (PARTITION BY family_id)
