-- Each manifest plugin with its ordered repository list (null when the list was null).
SELECT mp.catalog_id, mp.plugin_pos, mp.name, mp.original_author, mp.description, mp.endorsed_author,
       CASE WHEN mp.has_repo_list THEN coalesce(
           (SELECT list({'author': r.author, 'name': r.name, 'branch': r.branch, 'location': r.location}
                        ORDER BY r.fork_pos)
            FROM manifest_repos r WHERE r.catalog_id = mp.catalog_id AND r.plugin_pos = mp.plugin_pos), []) END
           AS repositories
FROM manifest_plugins mp
