-- Clean releases: one row per (repo_id, source_pos).
SELECT DISTINCT repo_id, source_pos, tag, title, body, assets, created_at, published_at FROM releases
