-- (author, name) keys listed more than once in a catalog's manifest.
SELECT catalog_id, author, name, count(*) AS occurrences, list(DISTINCT plugin_pos ORDER BY plugin_pos) AS plugin_positions
FROM manifest_repos GROUP BY catalog_id, author, name HAVING count(*) > 1
