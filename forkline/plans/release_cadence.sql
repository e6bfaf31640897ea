-- Per fork of each catalog's newest snapshot: dated releases, first and
-- latest release date, median gap in days between consecutive release dates
-- (mean of the middle two for an even count) and days since the latest
-- release at 2025-07-03T00:00:00Z.
WITH headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots),
newest AS (
    SELECT snapshot_id FROM headers
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
),
f AS (SELECT fk.* FROM forks fk JOIN newest USING (snapshot_id)),
d AS (
    SELECT snapshot_id, plugin_pos, fork_pos, epoch_us(r.date) AS us
    FROM (SELECT snapshot_id, plugin_pos, fork_pos, unnest(releases) AS r FROM f)
    WHERE r.date IS NOT NULL
),
g AS (
    SELECT *, us - lag(us) OVER (PARTITION BY snapshot_id, plugin_pos, fork_pos ORDER BY us) AS gap FROM d
),
per_fork AS (
    SELECT snapshot_id, plugin_pos, fork_pos, count(*) AS n, min(us) AS first_us, max(us) AS last_us,
           list_sort(list(gap) FILTER (WHERE gap IS NOT NULL)) AS gaps
    FROM g GROUP BY snapshot_id, plugin_pos, fork_pos
)
SELECT f.catalog_id, f.plugin_pos, f.fork_pos, f.author, f.name, coalesce(p.n, 0)::INTEGER AS release_count,
       make_timestamp(p.first_us) AS first_release_date, make_timestamp(p.last_us) AS latest_release_date,
       CASE WHEN len(p.gaps) > 0 THEN
           CAST(p.gaps[(len(p.gaps) - 1) // 2 + 1] + p.gaps[len(p.gaps) // 2 + 1] AS DOUBLE) / 2 / 86400000000.0
       END AS median_gap_days,
       CAST(1751500800000000 - p.last_us AS DOUBLE) / 86400000000.0 AS days_since_latest
FROM f LEFT JOIN per_fork p USING (snapshot_id, plugin_pos, fork_pos)
