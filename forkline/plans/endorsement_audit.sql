-- Plugins of each newest snapshot whose endorsed author matches no fork author exactly.
WITH latest AS (
    SELECT catalog_id, snapshot_id FROM (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots)
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
)
SELECT p.catalog_id, p.plugin_pos, p.endorsed_author,
       (SELECT count(*) FROM forks f WHERE f.snapshot_id = p.snapshot_id AND f.plugin_pos = p.plugin_pos) AS fork_count,
       EXISTS (SELECT 1 FROM forks f WHERE f.snapshot_id = p.snapshot_id AND f.plugin_pos = p.plugin_pos
               AND lower(f.author) = lower(p.endorsed_author)) AS case_only_match
FROM plugins p JOIN latest l ON l.snapshot_id = p.snapshot_id
WHERE p.endorsed_author IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM forks f WHERE f.snapshot_id = p.snapshot_id AND f.plugin_pos = p.plugin_pos
                  AND f.author = p.endorsed_author)
