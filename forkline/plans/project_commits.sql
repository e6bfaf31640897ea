-- One snapshot commit value per (repo_id, sha); author is the login, else the git author name.
SELECT DISTINCT repo_id, sha AS hash, message, coalesce(author_login, author_name) AS author, committed_at AS date
FROM commits
