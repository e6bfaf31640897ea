-- Matched fork pairs differing in location, commit or releases.
WITH headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated, model_version FROM snapshots),
pairs AS (
    SELECT * FROM (
        SELECT catalog_id, snapshot_id, model_version,
               lag(snapshot_id) OVER w AS old_snapshot_id,
               lag(model_version) OVER w AS old_model_version
        FROM headers
        WINDOW w AS (PARTITION BY catalog_id ORDER BY updated, snapshot_id)
    ) WHERE old_snapshot_id IS NOT NULL
),
matched AS (
    SELECT p.catalog_id, p.snapshot_id, p.old_snapshot_id, n.plugin_pos, n.fork_pos,
           o.plugin_pos AS old_plugin_pos, o.fork_pos AS old_fork_pos, n.author, n.name,
           n.location, o.location AS old_location, n."commit" AS new_commit, o."commit" AS old_commit,
           n.releases, o.releases AS old_releases
    FROM pairs p
    JOIN forks n ON n.snapshot_id = p.snapshot_id
    JOIN forks o ON o.snapshot_id = p.old_snapshot_id
               AND o.author IS NOT DISTINCT FROM n.author AND o.name IS NOT DISTINCT FROM n.name
)
SELECT snapshot_id, plugin_pos, fork_pos, old_plugin_pos, old_fork_pos FROM matched
WHERE location IS DISTINCT FROM old_location OR new_commit IS DISTINCT FROM old_commit
   OR releases IS DISTINCT FROM old_releases
