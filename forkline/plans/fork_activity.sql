WITH listed AS (
    SELECT m.catalog_id, m.plugin_pos, m.fork_pos, min(r.repo_id) AS repo_id
    FROM manifest_repos m
    JOIN repos r ON lower(r.owner) = lower(coalesce(m.location, m.author)) AND lower(r.name) = lower(m.name)
    GROUP BY ALL
),
activity AS (
    SELECT repo_id, count(DISTINCT sha) AS commits,
           count(DISTINCT sha) FILTER (committed_at > TIMESTAMP '2025-07-03' - INTERVAL 30 DAY) AS recent_commits,
           count(DISTINCT coalesce(author_login, author_name)) AS contributors, max(committed_at) AS last_commit
    FROM commits GROUP BY repo_id
)
SELECT catalog_id, plugin_pos, fork_pos, repo_id, coalesce(commits, 0) AS commits,
       coalesce(recent_commits, 0) AS recent_commits, coalesce(contributors, 0) AS contributors, last_commit
FROM listed LEFT JOIN activity USING (repo_id)
