-- Forks whose (author, name) the previous snapshot lacks; the first fork per key.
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
SELECT p.snapshot_id, p.old_snapshot_id, n.plugin_pos, n.fork_pos, n.author, n.name
FROM pairs p JOIN forks n ON n.snapshot_id = p.snapshot_id
WHERE NOT EXISTS (SELECT 1 FROM forks o WHERE o.snapshot_id = p.old_snapshot_id
                  AND o.author IS NOT DISTINCT FROM n.author AND o.name IS NOT DISTINCT FROM n.name)
QUALIFY row_number() OVER (PARTITION BY p.snapshot_id, n.author, n.name ORDER BY n.plugin_pos, n.fork_pos) = 1
