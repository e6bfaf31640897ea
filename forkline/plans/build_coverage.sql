-- Per catalog: plugins, plugins without a repository list, plugins with a
-- list but no resolving repository, listed repositories, how many resolve
-- and how many fail at the repository, branch and commit steps.
WITH repo_pick AS (
    SELECT r.repo_id, r.default_branch, k.owner_key, k.name_key
    FROM (SELECT lower(owner) AS owner_key, lower(name) AS name_key, min(repo_id) AS repo_id
          FROM repos GROUP BY lower(owner), lower(name)) k
    JOIN repos r ON r.repo_id = k.repo_id
),
resolved AS (
    SELECT m.catalog_id, m.plugin_pos, rp.repo_id, coalesce(m.branch, rp.default_branch) AS use_branch
    FROM manifest_repos m
    LEFT JOIN repo_pick rp
      ON rp.owner_key = lower(coalesce(m.location, m.author)) AND rp.name_key = lower(m.name)
),
steps AS (
    SELECT rs.catalog_id, rs.plugin_pos,
           CASE WHEN rs.repo_id IS NULL THEN 'repository'
                WHEN b.head_sha IS NULL THEN 'branch'
                WHEN NOT EXISTS (SELECT 1 FROM commits c WHERE c.repo_id = rs.repo_id AND c.sha = b.head_sha)
                    THEN 'commit' END AS failed_step
    FROM resolved rs
    LEFT JOIN branches b ON b.repo_id = rs.repo_id AND b.branch = rs.use_branch
),
repo_counts AS (
    SELECT catalog_id, count(*) AS listed_repositories,
           count(*) FILTER (WHERE failed_step IS NULL) AS resolved,
           count(*) FILTER (WHERE failed_step = 'repository') AS failed_repository,
           count(*) FILTER (WHERE failed_step = 'branch') AS failed_branch,
           count(*) FILTER (WHERE failed_step = 'commit') AS failed_commit
    FROM steps GROUP BY catalog_id
),
built AS (SELECT DISTINCT catalog_id, plugin_pos FROM steps WHERE failed_step IS NULL),
plugin_counts AS (
    SELECT p.catalog_id, count(*) AS plugins,
           count(*) FILTER (WHERE NOT p.has_repo_list) AS plugins_without_list,
           count(*) FILTER (WHERE p.has_repo_list AND b.plugin_pos IS NULL) AS plugins_without_forks
    FROM manifest_plugins p
    LEFT JOIN built b ON b.catalog_id = p.catalog_id AND b.plugin_pos = p.plugin_pos
    GROUP BY p.catalog_id
)
SELECT p.catalog_id, p.plugins, p.plugins_without_list, p.plugins_without_forks,
       coalesce(r.listed_repositories, 0) AS listed_repositories, coalesce(r.resolved, 0) AS resolved,
       coalesce(r.failed_repository, 0) AS failed_repository, coalesce(r.failed_branch, 0) AS failed_branch,
       coalesce(r.failed_commit, 0) AS failed_commit
FROM plugin_counts p LEFT JOIN repo_counts r ON r.catalog_id = p.catalog_id
