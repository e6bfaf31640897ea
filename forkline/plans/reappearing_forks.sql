-- Fork keys back in a snapshot after being absent from the one before, having been present earlier.
WITH headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots),
seq AS (
    SELECT catalog_id, snapshot_id,
           row_number() OVER (PARTITION BY catalog_id ORDER BY updated, snapshot_id) AS k
    FROM headers
),
present AS (
    SELECT DISTINCT s.catalog_id, f.author, f.name, s.k, s.snapshot_id
    FROM forks f JOIN seq s ON s.snapshot_id = f.snapshot_id
),
gaps AS (
    SELECT *, lag(k) OVER (PARTITION BY catalog_id, author, name ORDER BY k) AS prev_k FROM present
)
SELECT g.catalog_id, g.author, g.name, g.snapshot_id, s.snapshot_id AS gap_from
FROM gaps g JOIN seq s ON s.catalog_id = g.catalog_id AND s.k = g.prev_k + 1
WHERE g.prev_k IS NOT NULL AND g.prev_k < g.k - 1
