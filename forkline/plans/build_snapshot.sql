-- Forks of a fresh build: resolved repository, head commit and one page of published release ids.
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
release_page AS (
    SELECT * FROM (
        SELECT d.*, dense_rank() OVER (PARTITION BY repo_id ORDER BY source_pos) AS page_rank
        FROM (SELECT DISTINCT repo_id, source_pos, tag, title, body, created_at, published_at FROM releases) d
    ) WHERE page_rank <= 30
),
release_lists AS (
    SELECT repo_id, list(tag ORDER BY source_pos) AS ids, list(created_at ORDER BY source_pos) AS dates
    FROM release_page WHERE published_at IS NOT NULL GROUP BY repo_id
)
SELECT h.catalog_id, h.plugin_pos, h.fork_pos, h.author, h.owner AS location, h.name,
       h.c_message AS commit_message, h.c_sha AS commit_hash, h.c_author AS commit_author, h.c_date AS commit_date,
       coalesce(rl.ids, []::VARCHAR[]) AS release_ids
FROM heads h
JOIN manifest_plugins mp ON mp.catalog_id = h.catalog_id AND mp.plugin_pos = h.plugin_pos AND mp.has_repo_list
LEFT JOIN release_lists rl ON rl.repo_id = h.repo_id
WHERE h.c_sha IS NOT NULL
