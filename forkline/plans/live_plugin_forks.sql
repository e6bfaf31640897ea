-- The detail view of every plugin that a lookup by name finds, in each catalog's newest snapshot.
WITH latest AS (
    SELECT catalog_id, snapshot_id FROM (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots)
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
),
plugin AS (
    SELECT pl.* FROM plugins pl JOIN latest l ON l.snapshot_id = pl.snapshot_id
    WHERE pl.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pl.snapshot_id, pl.name ORDER BY pl.plugin_pos) = 1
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
SELECT p.catalog_id, p.snapshot_id, p.plugin_pos, p.name AS plugin_name, p.original_author AS plugin_author, p.description AS plugin_description,
       f.fork_pos, f.author, f.name,
       'https://github.com/' || coalesce(f.location, '') || '/' || coalesce(f.name, '') AS repo_url,
       f."commit".message AS commit_message, f."commit".date AS commit_date,
       lr.r.title AS release_title, lr.r.date AS release_date,
       CASE WHEN lr.i IS NOT NULL THEN 'https://github.com/' || coalesce(f.author, '') || '/' || coalesce(f.name, '')
            || '/releases/' || coalesce(lr.r.id, '') END AS release_url,
       len(f.releases) > 0 AS has_releases
FROM plugin p JOIN forks f ON f.snapshot_id = p.snapshot_id AND f.plugin_pos = p.plugin_pos
LEFT JOIN latest_rel lr ON lr.snapshot_id = f.snapshot_id AND lr.plugin_pos = f.plugin_pos AND lr.fork_pos = f.fork_pos
