-- Per fork, the release with the greatest date (earlier element on ties).
WITH rel AS (
    SELECT snapshot_id, plugin_pos, fork_pos, unnest(releases) AS r, generate_subscripts(releases, 1) AS i
    FROM forks
),
latest_rel AS (
    SELECT snapshot_id, plugin_pos, fork_pos, r, i FROM rel
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, plugin_pos, fork_pos
                               ORDER BY r.date DESC NULLS LAST, i) = 1
)
SELECT f.snapshot_id, f.plugin_pos, f.fork_pos, CAST(lr.i - 1 AS INTEGER) AS release_pos, lr.r.id AS release_id,
       lr.r.title AS release_title, lr.r.date AS release_date
FROM forks f LEFT JOIN latest_rel lr
  ON lr.snapshot_id = f.snapshot_id AND lr.plugin_pos = f.plugin_pos AND lr.fork_pos = f.fork_pos
