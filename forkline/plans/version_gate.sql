-- Consecutive snapshot pairs per catalog and whether both carry model version 1.
WITH headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated, model_version FROM snapshots),
pairs AS (
    SELECT * FROM (
        SELECT catalog_id, snapshot_id, model_version,
               lag(snapshot_id) OVER w AS old_snapshot_id,
               lag(model_version) OVER w AS old_model_version
        FROM headers
        WINDOW w AS (PARTITION BY catalog_id ORDER BY updated, snapshot_id)
    ) WHERE old_snapshot_id IS NOT NULL
)
SELECT catalog_id, snapshot_id, old_snapshot_id,
       coalesce(model_version = '1' AND old_model_version = '1', false) AS passes
FROM pairs
