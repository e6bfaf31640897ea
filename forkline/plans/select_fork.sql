-- Per plugin, the first fork by the endorsed author, else the freshest fork.
WITH endorsed AS (
    SELECT p.snapshot_id, p.plugin_pos, min(f.fork_pos) AS fork_pos
    FROM plugins p JOIN forks f ON f.snapshot_id = p.snapshot_id AND f.plugin_pos = p.plugin_pos
                               AND f.author IS NOT DISTINCT FROM p.endorsed_author
    GROUP BY p.snapshot_id, p.plugin_pos
),
fresh AS (
    SELECT snapshot_id, plugin_pos, fork_pos FROM forks
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, plugin_pos ORDER BY "commit".date DESC NULLS LAST, fork_pos) = 1
)
SELECT p.snapshot_id, p.plugin_pos, f.fork_pos, f.author, e.fork_pos IS NOT NULL AS endorsed
FROM plugins p
LEFT JOIN endorsed e ON e.snapshot_id = p.snapshot_id AND e.plugin_pos = p.plugin_pos
LEFT JOIN fresh fr ON fr.snapshot_id = p.snapshot_id AND fr.plugin_pos = p.plugin_pos
LEFT JOIN forks f ON f.snapshot_id = p.snapshot_id AND f.plugin_pos = p.plugin_pos
                 AND f.fork_pos = coalesce(e.fork_pos, fr.fork_pos)
