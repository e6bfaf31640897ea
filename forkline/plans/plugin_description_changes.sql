-- Plugins whose description differs (null-safely) from the previous snapshot
-- of their catalog (snapshots ordered by updated, then id), matched by exact
-- name; the first plugin per name in a snapshot stands for the name.
WITH headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots),
pairs AS (
    SELECT * FROM (
        SELECT catalog_id, snapshot_id,
               lag(snapshot_id) OVER (PARTITION BY catalog_id ORDER BY updated, snapshot_id) AS old_snapshot_id
        FROM headers
    ) WHERE old_snapshot_id IS NOT NULL
),
first_per_name AS (
    SELECT snapshot_id, name, plugin_pos, description FROM (SELECT DISTINCT * FROM plugins)
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, name ORDER BY plugin_pos) = 1
)
SELECT p.catalog_id, p.snapshot_id, p.old_snapshot_id, n.name, n.plugin_pos, o.plugin_pos AS old_plugin_pos,
       o.description AS old_description, n.description
FROM pairs p
JOIN first_per_name n ON n.snapshot_id = p.snapshot_id
JOIN first_per_name o ON o.snapshot_id = p.old_snapshot_id AND o.name IS NOT DISTINCT FROM n.name
WHERE n.description IS DISTINCT FROM o.description
