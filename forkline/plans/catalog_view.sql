-- Newest snapshot of each catalog: one row per plugin with its selected fork and latest release.
WITH latest AS (
    SELECT catalog_id, snapshot_id FROM (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots)
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
),
p AS (SELECT pl.* FROM plugins pl JOIN latest l ON l.snapshot_id = pl.snapshot_id),
f AS (SELECT fk.* FROM forks fk JOIN latest l ON l.snapshot_id = fk.snapshot_id),
endorsed AS (
    SELECT p.snapshot_id, p.plugin_pos, min(f.fork_pos) AS fork_pos
    FROM p JOIN f ON f.snapshot_id = p.snapshot_id AND f.plugin_pos = p.plugin_pos
                 AND f.author IS NOT DISTINCT FROM p.endorsed_author
    GROUP BY p.snapshot_id, p.plugin_pos
),
fresh AS (
    SELECT snapshot_id, plugin_pos, fork_pos FROM f
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, plugin_pos
                               ORDER BY "commit".date DESC NULLS LAST, fork_pos) = 1
),
frel AS (
    SELECT snapshot_id, plugin_pos, fork_pos, unnest(releases) AS r, generate_subscripts(releases, 1) AS i FROM f
),
flatest AS (
    SELECT * FROM frel QUALIFY row_number() OVER (PARTITION BY snapshot_id, plugin_pos, fork_pos
                                                  ORDER BY r.date DESC NULLS LAST, i) = 1
),
catalog AS (
    SELECT p.catalog_id, p.snapshot_id, p.plugin_pos, p.name, p.original_author, p.description,
           sf.fork_pos, sf.author AS fork_author, sf."commit".message AS commit_message,
           sf."commit".date AS commit_date, lr.r.title AS release_title, lr.r.date AS release_date
    FROM p
    LEFT JOIN endorsed e ON e.snapshot_id = p.snapshot_id AND e.plugin_pos = p.plugin_pos
    LEFT JOIN fresh fr ON fr.snapshot_id = p.snapshot_id AND fr.plugin_pos = p.plugin_pos
    LEFT JOIN f sf ON sf.snapshot_id = p.snapshot_id AND sf.plugin_pos = p.plugin_pos
                  AND sf.fork_pos = coalesce(e.fork_pos, fr.fork_pos)
    LEFT JOIN flatest lr ON lr.snapshot_id = sf.snapshot_id AND lr.plugin_pos = sf.plugin_pos
                        AND lr.fork_pos = sf.fork_pos
)
SELECT * FROM catalog
