-- Clean commits: one row per (repo_id, sha).
SELECT DISTINCT repo_id, sha, message, author_login, author_name, committed_at FROM commits
