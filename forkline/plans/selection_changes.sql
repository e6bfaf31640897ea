-- Plugins whose selected fork (first fork by the endorsed author, null equal
-- to null, else the newest head commit with ties to the lowest position)
-- differs from the previous snapshot of their catalog, matched by exact
-- plugin name (first plugin per name); forks compare by (author, name) and a
-- pick appearing or vanishing counts.
WITH headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots),
pairs AS (
    SELECT * FROM (
        SELECT catalog_id, snapshot_id,
               lag(snapshot_id) OVER (PARTITION BY catalog_id ORDER BY updated, snapshot_id) AS old_snapshot_id
        FROM headers
    ) WHERE old_snapshot_id IS NOT NULL
),
p AS (SELECT DISTINCT * FROM plugins),
f AS (SELECT DISTINCT * FROM forks),
endorsed AS (
    SELECT p.snapshot_id, p.plugin_pos, min(f.fork_pos) AS fork_pos
    FROM p JOIN f ON f.snapshot_id = p.snapshot_id AND f.plugin_pos = p.plugin_pos
                 AND f.author IS NOT DISTINCT FROM p.endorsed_author
    GROUP BY p.snapshot_id, p.plugin_pos
),
fresh AS (
    SELECT snapshot_id, plugin_pos, fork_pos FROM f
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, plugin_pos ORDER BY "commit".date DESC NULLS LAST, fork_pos) = 1
),
picked AS (
    SELECT p.snapshot_id, p.plugin_pos, p.name, f.fork_pos IS NOT NULL AS has_pick, f.author AS fork_author,
           f.name AS fork_name, e.fork_pos IS NOT NULL AS endorsed
    FROM p
    LEFT JOIN endorsed e ON e.snapshot_id = p.snapshot_id AND e.plugin_pos = p.plugin_pos
    LEFT JOIN fresh fr ON fr.snapshot_id = p.snapshot_id AND fr.plugin_pos = p.plugin_pos
    LEFT JOIN f ON f.snapshot_id = p.snapshot_id AND f.plugin_pos = p.plugin_pos
               AND f.fork_pos = coalesce(e.fork_pos, fr.fork_pos)
),
first_per_name AS (
    SELECT * FROM picked QUALIFY row_number() OVER (PARTITION BY snapshot_id, name ORDER BY plugin_pos) = 1
)
SELECT pr.catalog_id, pr.snapshot_id, pr.old_snapshot_id, n.name, n.plugin_pos,
       o.fork_author AS old_fork_author, o.fork_name AS old_fork_name, n.fork_author, n.fork_name, n.endorsed
FROM pairs pr
JOIN first_per_name n ON n.snapshot_id = pr.snapshot_id
JOIN first_per_name o ON o.snapshot_id = pr.old_snapshot_id AND o.name IS NOT DISTINCT FROM n.name
WHERE n.has_pick IS DISTINCT FROM o.has_pick OR n.fork_author IS DISTINCT FROM o.fork_author
   OR n.fork_name IS DISTINCT FROM o.fork_name
