-- Columns: project_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, phase string,
--          sightings bigint
WITH winners AS (
    SELECT project_id, seen_at, nullif(phase, '') AS state
    FROM project_snapshots
    WHERE project_id IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id, seen_at ORDER BY batch_no DESC, state DESC NULLS LAST
    ) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY seen_at)
              - row_number() OVER (PARTITION BY project_id, state ORDER BY seen_at) AS run
    FROM winners
)
SELECT project_id, min(seen_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY project_id ORDER BY valid_from) AS valid_to,
       state AS phase, count(*) AS sightings
FROM runs
GROUP BY project_id, state, run
