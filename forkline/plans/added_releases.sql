-- Ids of releases the old fork lacks, first copy per id, in list order.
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
),
new_el AS (
    SELECT snapshot_id, plugin_pos, fork_pos, old_plugin_pos, old_fork_pos, unnest(releases) AS r, generate_subscripts(releases, 1) AS i FROM matched
),
old_ids AS (
    SELECT snapshot_id, plugin_pos, fork_pos, old_plugin_pos, old_fork_pos, u.id FROM (SELECT snapshot_id, plugin_pos, fork_pos, old_plugin_pos, old_fork_pos, unnest(old_releases) AS u FROM matched)
),
added AS (
    SELECT e.* FROM new_el e
    WHERE NOT EXISTS (SELECT 1 FROM old_ids o WHERE o.snapshot_id = e.snapshot_id AND o.plugin_pos = e.plugin_pos AND o.fork_pos = e.fork_pos AND o.old_plugin_pos = e.old_plugin_pos AND o.old_fork_pos = e.old_fork_pos AND o.id IS NOT DISTINCT FROM e.r.id)
    QUALIFY row_number() OVER (PARTITION BY e.snapshot_id, e.plugin_pos, e.fork_pos, e.old_plugin_pos,
                                            e.old_fork_pos, e.r.id ORDER BY e.i) = 1
),
recent AS (SELECT * FROM added WHERE r.date > TIMESTAMPTZ '2025-06-03 00:00:00+00')
SELECT snapshot_id, plugin_pos, fork_pos, old_plugin_pos, old_fork_pos, list(r.id ORDER BY i) AS added_ids FROM added GROUP BY snapshot_id, plugin_pos, fork_pos, old_plugin_pos, old_fork_pos
