-- Default catalog order: name under the Unicode root collation, nulls first, then position.
WITH latest AS (
    SELECT catalog_id, snapshot_id FROM (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots)
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
)
SELECT p.catalog_id, p.plugin_pos, p.name,
       CAST(row_number() OVER (PARTITION BY p.catalog_id ORDER BY icu_sort_key(p.name, 'root') NULLS FIRST,
                                                                p.plugin_pos) - 1 AS INTEGER) AS rank
FROM plugins p JOIN latest l ON l.snapshot_id = p.snapshot_id
