-- Published release ids and dates from one page for every resolved fork.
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
SELECT rs.catalog_id, rs.plugin_pos, rs.fork_pos, rs.repo_id,
       coalesce(rl.ids, []::VARCHAR[]) AS release_ids, coalesce(rl.dates, []::TIMESTAMPTZ[]) AS release_dates
FROM resolved rs LEFT JOIN release_lists rl ON rl.repo_id = rs.repo_id
WHERE rs.repo_id IS NOT NULL
