-- Latest release of both forks of each matched pair and whether it changed.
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
rel AS (
    SELECT snapshot_id, plugin_pos, fork_pos, unnest(releases) AS r, generate_subscripts(releases, 1) AS i
    FROM forks
),
latest_rel AS (
    SELECT snapshot_id, plugin_pos, fork_pos, r, i FROM rel
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, plugin_pos, fork_pos
                               ORDER BY r.date DESC NULLS LAST, i) = 1
)
SELECT m.snapshot_id, m.plugin_pos, m.fork_pos, m.old_plugin_pos, m.old_fork_pos,
       nl.r.id AS new_latest_id, ol.r.id AS old_latest_id,
       (nl.r IS NULL OR nl.r IS DISTINCT FROM ol.r) AS changed
FROM matched m
LEFT JOIN latest_rel nl ON nl.snapshot_id = m.snapshot_id AND nl.plugin_pos = m.plugin_pos AND nl.fork_pos = m.fork_pos
LEFT JOIN latest_rel ol ON ol.snapshot_id = m.old_snapshot_id AND ol.plugin_pos = m.old_plugin_pos
                       AND ol.fork_pos = m.old_fork_pos
