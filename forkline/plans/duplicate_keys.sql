-- (author, name) keys repeated inside a snapshot.
SELECT snapshot_id, author, name, count(*) AS occurrences FROM forks
GROUP BY snapshot_id, author, name HAVING count(*) > 1
