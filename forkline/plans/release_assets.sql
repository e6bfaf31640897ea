-- Per plugin of each catalog's newest snapshot (greatest updated, then id)
-- with at least one release: releases across its forks, releases with no
-- files, distinct non-null file names, and file names found in releases of
-- two or more of its forks.
WITH headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots),
newest AS (
    SELECT snapshot_id FROM headers
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
),
f AS (SELECT fk.* FROM forks fk JOIN newest USING (snapshot_id)),
r AS (SELECT catalog_id, snapshot_id, plugin_pos, fork_pos, unnest(releases) AS rel FROM f),
per_plugin AS (
    SELECT catalog_id, snapshot_id, plugin_pos, count(*) AS releases,
           count(*) FILTER (WHERE coalesce(len(rel.files), 0) = 0) AS releases_without_files
    FROM r GROUP BY catalog_id, snapshot_id, plugin_pos
),
files AS (
    SELECT snapshot_id, plugin_pos, file, count(DISTINCT fork_pos) AS forks
    FROM (SELECT snapshot_id, plugin_pos, fork_pos, unnest(rel.files) AS file FROM r)
    WHERE file IS NOT NULL
    GROUP BY snapshot_id, plugin_pos, file
),
per_file AS (
    SELECT snapshot_id, plugin_pos, count(*) AS file_names, count(*) FILTER (WHERE forks >= 2) AS shared_file_names
    FROM files GROUP BY snapshot_id, plugin_pos
)
SELECT p.catalog_id, p.plugin_pos, p.releases, p.releases_without_files,
       coalesce(q.file_names, 0) AS file_names, coalesce(q.shared_file_names, 0) AS shared_file_names
FROM per_plugin p LEFT JOIN per_file q USING (snapshot_id, plugin_pos)
