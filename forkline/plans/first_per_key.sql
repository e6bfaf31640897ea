-- First plugin per exact name in each snapshot and how many repeat it.
SELECT snapshot_id, name, min(plugin_pos) AS plugin_pos, count(*) - 1 AS duplicates
FROM plugins GROUP BY snapshot_id, name
