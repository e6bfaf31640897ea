-- Releases among the 30 smallest distinct source positions of each repository, drafts included.
WITH release_page AS (
    SELECT * FROM (
        SELECT d.*, dense_rank() OVER (PARTITION BY repo_id ORDER BY source_pos) AS page_rank
        FROM (SELECT DISTINCT repo_id, source_pos, tag, title, body, created_at, published_at FROM releases) d
    ) WHERE page_rank <= 30
),
release_lists AS (
    SELECT repo_id, list(tag ORDER BY source_pos) AS ids, list(created_at ORDER BY source_pos) AS dates
    FROM release_page WHERE published_at IS NOT NULL GROUP BY repo_id
)
SELECT repo_id, source_pos, tag, published_at FROM release_page
