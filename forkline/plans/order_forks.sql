-- Default fork order: author under the Unicode root collation, nulls first, then position.
WITH latest AS (
    SELECT catalog_id, snapshot_id FROM (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots)
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
)
SELECT f.catalog_id, f.plugin_pos, f.fork_pos, f.author,
       CAST(row_number() OVER (PARTITION BY f.catalog_id, f.plugin_pos
                               ORDER BY icu_sort_key(f.author, 'root') NULLS FIRST, f.fork_pos) - 1 AS INTEGER) AS rank
FROM forks f JOIN latest l ON l.snapshot_id = f.snapshot_id
