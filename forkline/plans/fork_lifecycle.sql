-- Per catalog and (author, name) fork key: first and last snapshot listing
-- it (snapshots ordered by updated, then id), how many snapshots list it,
-- how many times it came back after being absent, and whether the newest
-- snapshot of the catalog lists it.
WITH headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots),
seq AS (
    SELECT catalog_id, snapshot_id,
           row_number() OVER (PARTITION BY catalog_id ORDER BY updated, snapshot_id) - 1 AS k
    FROM headers
),
newest AS (SELECT catalog_id, max(k) AS newest_k FROM seq GROUP BY catalog_id),
present AS (
    SELECT DISTINCT s.catalog_id, f.author, f.name, s.k, s.snapshot_id
    FROM forks f JOIN seq s ON s.snapshot_id = f.snapshot_id
),
marked AS (
    SELECT *, CASE WHEN lag(k) OVER (PARTITION BY catalog_id, author, name ORDER BY k) < k - 1
                   THEN 1 ELSE 0 END AS returned
    FROM present
)
SELECT m.catalog_id, m.author, m.name, arg_min(m.snapshot_id, m.k) AS first_snapshot_id,
       arg_max(m.snapshot_id, m.k) AS last_snapshot_id, count(*) AS snapshots_listed,
       sum(m.returned) AS returns, max(m.k) = n.newest_k AS listed_in_newest
FROM marked m JOIN newest n USING (catalog_id)
GROUP BY m.catalog_id, m.author, m.name, n.newest_k
