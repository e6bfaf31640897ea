-- One row per release element with its list position.
SELECT snapshot_id, plugin_pos, fork_pos, CAST(release_pos AS INTEGER) AS release_pos, r.id AS id, r.title AS title,
       r.date AS date, CAST(coalesce(len(r.files), 0) AS INTEGER) AS file_count
FROM (SELECT snapshot_id, plugin_pos, fork_pos, unnest(releases) AS r, generate_subscripts(releases, 1) - 1 AS release_pos
      FROM forks)
