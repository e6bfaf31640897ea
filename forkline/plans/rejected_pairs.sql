-- Consecutive snapshot pairs that pass the version gate but repeat an
-- (author, name) fork key on the new side, the old side or both; the diff
-- skips them instead of multiplying rows.
WITH headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated, model_version FROM snapshots),
pairs AS (
    SELECT * FROM (
        SELECT catalog_id, snapshot_id, model_version,
               lag(snapshot_id) OVER w AS old_snapshot_id,
               lag(model_version) OVER w AS old_model_version
        FROM headers
        WINDOW w AS (PARTITION BY catalog_id ORDER BY updated, snapshot_id)
    ) WHERE old_snapshot_id IS NOT NULL AND model_version = '1' AND old_model_version = '1'
),
repeated AS (
    SELECT DISTINCT snapshot_id FROM forks GROUP BY snapshot_id, author, name HAVING count(*) > 1
),
sides AS (
    SELECT p.catalog_id, p.snapshot_id, p.old_snapshot_id, 'new' AS side
    FROM pairs p JOIN repeated r ON r.snapshot_id = p.snapshot_id
    UNION ALL
    SELECT p.catalog_id, p.snapshot_id, p.old_snapshot_id, 'old' AS side
    FROM pairs p JOIN repeated r ON r.snapshot_id = p.old_snapshot_id
)
SELECT catalog_id, snapshot_id, old_snapshot_id, list_sort(list(side)) AS sides_with_repeated_keys
FROM sides GROUP BY catalog_id, snapshot_id, old_snapshot_id
