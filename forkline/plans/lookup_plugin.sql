-- Per snapshot, the first plugin named exactly 'SkinZoom'.
SELECT snapshot_id, plugin_pos, name, original_author, description FROM plugins
WHERE name = 'SkinZoom'
QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY plugin_pos) = 1
