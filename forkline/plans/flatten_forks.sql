-- Forks beside their plugin's fields.
SELECT f.snapshot_id, f.plugin_pos, f.fork_pos, p.name AS plugin_name, p.endorsed_author, f.author, f.location, f.name,
       f."commit".hash AS commit_hash, f."commit".date AS commit_date, CAST(len(f.releases) AS INTEGER) AS release_count
FROM forks f JOIN plugins p ON p.snapshot_id = f.snapshot_id AND p.plugin_pos = f.plugin_pos
