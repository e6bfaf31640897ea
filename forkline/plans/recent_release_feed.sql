-- Releases in each catalog's newest snapshot dated within 30 days of 2025-07-03T00:00:00Z.
WITH latest AS (
    SELECT catalog_id, snapshot_id FROM (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots)
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
),
r AS (
    SELECT f.catalog_id, f.snapshot_id, f.plugin_pos, f.fork_pos, f.author, f.name, unnest(f.releases) AS r,
           generate_subscripts(f.releases, 1) - 1 AS release_pos
    FROM forks f JOIN latest l ON l.snapshot_id = f.snapshot_id
)
SELECT r.catalog_id, r.plugin_pos, r.fork_pos, CAST(r.release_pos AS INTEGER) AS release_pos, p.name AS plugin_name,
       r.author, r.r.id AS id, r.r.date AS date,
       'https://github.com/' || coalesce(r.author, '') || '/' || coalesce(r.name, '') || '/releases/' || coalesce(r.r.id, '') AS url
FROM r LEFT JOIN plugins p ON p.snapshot_id = r.snapshot_id AND p.plugin_pos = r.plugin_pos
WHERE r.r.date > TIMESTAMPTZ '2025-06-03 00:00:00+00'
