-- Built fork positions and authors per listed plugin, in manifest order.
WITH repo_pick AS (
    SELECT r.repo_id, r.default_branch, k.owner_key, k.name_key
    FROM (SELECT lower(owner) AS owner_key, lower(name) AS name_key, min(repo_id) AS repo_id
          FROM repos GROUP BY lower(owner), lower(name)) k
    JOIN repos r ON r.repo_id = k.repo_id
),
resolved AS (
    SELECT m.*, coalesce(m.location, m.author) AS owner, rp.repo_id, rp.default_branch,
           coalesce(m.branch, rp.default_branch) AS use_branch
    FROM manifest_repos m
    LEFT JOIN repo_pick rp
      ON rp.owner_key = lower(coalesce(m.location, m.author)) AND rp.name_key = lower(m.name)
),
heads AS (
    SELECT rs.*, b.head_sha,
           c.sha AS c_sha, c.message AS c_message, coalesce(c.author_login, c.author_name) AS c_author,
           c.committed_at AS c_date
    FROM resolved rs
    LEFT JOIN branches b ON b.repo_id = rs.repo_id AND b.branch = rs.use_branch
    LEFT JOIN (SELECT DISTINCT repo_id, sha, message, author_login, author_name, committed_at FROM commits) c
      ON c.repo_id = rs.repo_id AND c.sha = b.head_sha
),
built AS (SELECT catalog_id, plugin_pos, fork_pos, author FROM heads WHERE c_sha IS NOT NULL)
SELECT mp.catalog_id, mp.plugin_pos, mp.name,
       coalesce((SELECT list(b.fork_pos ORDER BY b.fork_pos) FROM built b
                 WHERE b.catalog_id = mp.catalog_id AND b.plugin_pos = mp.plugin_pos), []::INTEGER[]) AS fork_positions,
       coalesce((SELECT list(b.author ORDER BY b.fork_pos) FROM built b
                 WHERE b.catalog_id = mp.catalog_id AND b.plugin_pos = mp.plugin_pos), []::VARCHAR[]) AS fork_authors
FROM manifest_plugins mp WHERE mp.has_repo_list
