WITH weeks AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-06 00:00:00+00', TIMESTAMPTZ '2025-06-30 00:00:00+00', INTERVAL 7 DAY)) AS as_of
),
listed AS (
    SELECT m.catalog_id, m.plugin_pos, m.fork_pos, m.author, m.name, min(r.repo_id) AS repo_id
    FROM manifest_repos m
    JOIN manifest_plugins p ON p.catalog_id = m.catalog_id AND p.plugin_pos = m.plugin_pos AND p.has_repo_list
    JOIN repos r ON lower(r.owner) = lower(coalesce(m.location, m.author)) AND lower(r.name) = lower(m.name)
    GROUP BY ALL
),
heads AS (
    SELECT as_of, repo_id, max({'at': committed_at, 'sha': sha}) AS head
    FROM weeks JOIN commits ON committed_at <= as_of GROUP BY ALL
),
published AS (
    SELECT DISTINCT repo_id, source_pos, tag, created_at, published_at FROM releases WHERE published_at IS NOT NULL
),
counts AS (
    SELECT as_of, repo_id, count(*) AS release_count, first(tag ORDER BY created_at DESC, source_pos) AS latest_release_id
    FROM weeks JOIN published ON published_at <= as_of GROUP BY ALL
)
SELECT as_of, catalog_id, plugin_pos, fork_pos, author, name, head.sha AS commit_hash, head.at AS commit_date,
       coalesce(release_count, 0) AS release_count, latest_release_id
FROM listed JOIN heads USING (repo_id) LEFT JOIN counts USING (as_of, repo_id)
