-- Release count per fork and whether it has any.
SELECT snapshot_id, plugin_pos, fork_pos, CAST(len(releases) AS INTEGER) AS release_count, len(releases) > 0 AS has_releases
FROM forks
