-- Plugins of each catalog's newest snapshot with a text that contains one of seven searches.
WITH latest AS (
    SELECT snapshot_id FROM (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots)
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
),
p AS (SELECT * FROM plugins WHERE snapshot_id IN (FROM latest)),
f AS (SELECT * FROM forks WHERE snapshot_id IN (FROM latest)),
r AS (SELECT snapshot_id, plugin_pos, fork_pos, unnest(releases) AS r FROM f),
texts AS (
    SELECT snapshot_id, plugin_pos, NULL AS fork_pos, unnest([name, original_author, description]) AS text FROM p
    UNION ALL SELECT snapshot_id, plugin_pos, fork_pos, unnest([author, name, "commit".message]) FROM f
    UNION ALL SELECT snapshot_id, plugin_pos, fork_pos, unnest(list_concat([r.title, r.description], r.files)) FROM r
),
searches AS (SELECT unnest(['loot', 'FÜR gilde', '日本', 'v1', '`', '(updated)', '%']) AS search),
hits AS (SELECT DISTINCT search, snapshot_id, plugin_pos, fork_pos FROM texts JOIN searches ON contains(lower(text), lower(search)))
SELECT h.search, p.catalog_id, p.plugin_pos, p.name, bool_or(h.fork_pos IS NULL) AS in_plugin,
       coalesce(list(h.fork_pos ORDER BY h.fork_pos) FILTER (h.fork_pos IS NOT NULL), []) AS fork_positions
FROM hits h JOIN p USING (snapshot_id, plugin_pos)
GROUP BY h.search, p.catalog_id, p.plugin_pos, p.name
