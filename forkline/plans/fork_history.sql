WITH headers AS (
    SELECT *, row_number() OVER w AS seq, lead(updated) OVER w AS next_updated
    FROM (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots)
    WINDOW w AS (PARTITION BY catalog_id ORDER BY updated, snapshot_id)
),
listed AS (
    SELECT h.*, f.author, f.name, f.location, f.commit.hash AS commit_hash, f.releases
    FROM forks f JOIN headers h ON h.snapshot_id = f.snapshot_id
    QUALIFY row_number() OVER (PARTITION BY f.snapshot_id, f.author, f.name ORDER BY f.plugin_pos, f.fork_pos) = 1
),
marked AS (
    SELECT *, CASE WHEN lag(seq) OVER w = seq - 1 AND lag(location) OVER w IS NOT DISTINCT FROM location
                    AND lag(commit_hash) OVER w IS NOT DISTINCT FROM commit_hash
                    AND lag(releases) OVER w IS NOT DISTINCT FROM releases THEN 0 ELSE 1 END AS starts
    FROM listed WINDOW w AS (PARTITION BY catalog_id, author, name ORDER BY seq)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY catalog_id, author, name ORDER BY seq) AS period FROM marked
)
SELECT a.catalog_id, a.author, a.name, a.snapshot_id AS first_snapshot_id, a.updated AS valid_from,
       z.next_updated AS valid_to, z.seq - a.seq + 1 AS snapshots, a.location, a.commit_hash,
       len(a.releases)::INTEGER AS release_count
FROM runs a
JOIN runs z ON z.catalog_id = a.catalog_id AND z.author IS NOT DISTINCT FROM a.author
    AND z.name IS NOT DISTINCT FROM a.name AND z.period = a.period
WHERE a.starts = 1
QUALIFY row_number() OVER (PARTITION BY a.catalog_id, a.author, a.name, a.period ORDER BY z.seq DESC) = 1
