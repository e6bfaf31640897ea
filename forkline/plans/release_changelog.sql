WITH published AS (
    SELECT DISTINCT repo_id, source_pos, tag, created_at FROM releases WHERE published_at IS NOT NULL
),
ordered AS (
    SELECT *, lag(tag) OVER following AS previous_tag, lag(created_at) OVER following AS previous_at
    FROM published WINDOW following AS (PARTITION BY repo_id ORDER BY created_at, source_pos DESC)
),
made AS (
    SELECT repo_id, sha, min(committed_at) AS committed_at, min(coalesce(author_login, author_name)) AS author,
           replace(regexp_extract(coalesce(min(message), ''), '^[^\r\n]*'), '`', '') AS subject
    FROM commits GROUP BY repo_id, sha
)
SELECT o.repo_id, o.source_pos, o.tag, o.created_at AS released_at, o.previous_tag,
       count(m.sha) AS commits, count(DISTINCT m.author) AS contributors,
       coalesce(list(m.subject ORDER BY m.committed_at, m.sha) FILTER (m.sha IS NOT NULL), []) AS changes
FROM ordered o
LEFT JOIN made m ON m.repo_id = o.repo_id AND m.committed_at <= o.created_at
    AND (o.previous_at IS NULL OR m.committed_at > o.previous_at)
GROUP BY ALL
