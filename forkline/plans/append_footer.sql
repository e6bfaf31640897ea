-- Footer of each non-empty digest.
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
dup AS (
    SELECT DISTINCT snapshot_id FROM (
        SELECT snapshot_id FROM forks GROUP BY snapshot_id, author, name HAVING count(*) > 1)
),
ok AS (
    SELECT catalog_id, snapshot_id, old_snapshot_id FROM pairs
    WHERE model_version = '1' AND old_model_version = '1'
      AND snapshot_id NOT IN (SELECT snapshot_id FROM dup)
      AND old_snapshot_id NOT IN (SELECT snapshot_id FROM dup)
),
j AS (
    SELECT p.catalog_id, p.snapshot_id, p.old_snapshot_id, n.plugin_pos, n.fork_pos, n.author, n.name,
           n.location, n."commit" AS new_commit, n.releases,
           o.plugin_pos AS old_plugin_pos, o.fork_pos AS old_fork_pos, o."commit" AS old_commit,
           o.releases AS old_releases
    FROM ok p
    JOIN forks n ON n.snapshot_id = p.snapshot_id
    LEFT JOIN forks o ON o.snapshot_id = p.old_snapshot_id
                     AND o.author IS NOT DISTINCT FROM n.author AND o.name IS NOT DISTINCT FROM n.name
),
jm AS (SELECT * FROM j WHERE old_fork_pos IS NOT NULL),
rel AS (
    SELECT snapshot_id, plugin_pos, fork_pos, unnest(releases) AS r, generate_subscripts(releases, 1) AS i
    FROM forks
),
latest_rel AS (
    SELECT snapshot_id, plugin_pos, fork_pos, r, i FROM rel
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, plugin_pos, fork_pos
                               ORDER BY r.date DESC NULLS LAST, i) = 1
),
new_el AS (
    SELECT snapshot_id, plugin_pos, fork_pos, old_plugin_pos, old_fork_pos, unnest(releases) AS r, generate_subscripts(releases, 1) AS i FROM jm
),
old_ids AS (
    SELECT snapshot_id, plugin_pos, fork_pos, old_plugin_pos, old_fork_pos, u.id FROM (SELECT snapshot_id, plugin_pos, fork_pos, old_plugin_pos, old_fork_pos, unnest(old_releases) AS u FROM jm)
),
added AS (
    SELECT e.* FROM new_el e
    WHERE NOT EXISTS (SELECT 1 FROM old_ids o WHERE o.snapshot_id = e.snapshot_id AND o.plugin_pos = e.plugin_pos AND o.fork_pos = e.fork_pos AND o.old_plugin_pos = e.old_plugin_pos AND o.old_fork_pos = e.old_fork_pos AND o.id IS NOT DISTINCT FROM e.r.id)
    QUALIFY row_number() OVER (PARTITION BY e.snapshot_id, e.plugin_pos, e.fork_pos, e.old_plugin_pos,
                                            e.old_fork_pos, e.r.id ORDER BY e.i) = 1
),
recent AS (SELECT * FROM added WHERE r.date > TIMESTAMPTZ '2025-06-03 00:00:00+00'),
recent_sum AS (
    SELECT snapshot_id, plugin_pos, fork_pos, list(r.id ORDER BY i) AS ids,
           first(r ORDER BY r.date DESC, i) AS newest
    FROM recent GROUP BY snapshot_id, plugin_pos, fork_pos
),
flags AS (
    SELECT j.*, j.old_fork_pos IS NULL AS is_new,
           j.new_commit IS DISTINCT FROM j.old_commit AS commit_changed,
           (nl.r IS NULL OR nl.r IS DISTINCT FROM ol.r) AND rs.ids IS NOT NULL AS release_changed,
           nl.r AS new_latest, rs.ids, rs.newest
    FROM j
    LEFT JOIN latest_rel nl ON nl.snapshot_id = j.snapshot_id AND nl.plugin_pos = j.plugin_pos
                           AND nl.fork_pos = j.fork_pos
    LEFT JOIN latest_rel ol ON ol.snapshot_id = j.old_snapshot_id AND ol.plugin_pos = j.old_plugin_pos
                           AND ol.fork_pos = j.old_fork_pos
    LEFT JOIN recent_sum rs ON rs.snapshot_id = j.snapshot_id AND rs.plugin_pos = j.plugin_pos
                           AND rs.fork_pos = j.fork_pos
),
kinds AS (
    SELECT *, CASE WHEN is_new THEN 'new_fork'
                   WHEN commit_changed AND release_changed THEN 'commit_and_release'
                   WHEN commit_changed THEN 'commit'
                   WHEN release_changed THEN 'release' END AS kind
    FROM flags
),
diff AS (
    SELECT catalog_id, snapshot_id, old_snapshot_id, plugin_pos, fork_pos, author, name, kind,
           CASE WHEN kind <> 'release' THEN new_commit.hash END AS commit_hash,
           CASE WHEN kind = 'new_fork' THEN new_latest.id
                WHEN kind IN ('release', 'commit_and_release') THEN newest.id END AS latest_release_id,
           CASE WHEN kind IN ('release', 'commit_and_release') THEN ids ELSE []::VARCHAR[] END
               AS recent_release_ids,
           CASE WHEN kind IN ('release', 'commit_and_release') THEN newest END AS newest_release
    FROM kinds WHERE kind IS NOT NULL
),
card_counts AS (SELECT snapshot_id, count(*) AS n FROM diff GROUP BY snapshot_id)
SELECT snapshot_id, n AS card_count, n + 1 AS embed_count, n AS footer_index, 1127128 AS footer_color FROM card_counts
