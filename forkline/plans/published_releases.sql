-- Published releases as snapshot release values; the date is the creation time.
SELECT DISTINCT repo_id, source_pos, tag AS id, title, list_transform(assets, lambda a: a.name) AS files,
       body AS description, created_at AS date
FROM releases WHERE published_at IS NOT NULL
