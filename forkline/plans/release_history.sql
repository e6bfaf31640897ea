-- Every release of every fork in each catalog's newest snapshot.
WITH latest AS (
    SELECT catalog_id, snapshot_id FROM (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots)
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
),
r AS (
    SELECT f.catalog_id, f.plugin_pos, f.fork_pos, f.author, f.name, unnest(f.releases) AS r,
           generate_subscripts(f.releases, 1) - 1 AS release_pos
    FROM forks f JOIN latest l ON l.snapshot_id = f.snapshot_id
)
SELECT catalog_id, plugin_pos, fork_pos, CAST(release_pos AS INTEGER) AS release_pos, r.id AS id, r.title AS title,
       'https://github.com/' || coalesce(author, '') || '/' || coalesce(name, '') || '/releases/' || coalesce(r.id, '') AS url,
       r.date AS date, coalesce(array_to_string(list_transform(r.files, lambda x: coalesce(x, '')), ', '), '') AS files,
       r.description AS description
FROM r
