-- Per plugin, the fork with the newest head commit (lowest position on ties).
SELECT snapshot_id, plugin_pos, fork_pos, author, "commit".date AS commit_date FROM forks
QUALIFY row_number() OVER (PARTITION BY snapshot_id, plugin_pos ORDER BY "commit".date DESC NULLS LAST, fork_pos) = 1
