-- Forks whose fresh resolution (as a build would make it, one page of 30
-- release positions) differs from the newest snapshot of their catalog, matched
-- by author, name and which copy of these they are: added, dropped, moved
-- (another location), else head, releases or head_and_releases.
WITH repo_pick AS (
    SELECT r.repo_id, r.default_branch, k.owner_key, k.name_key
    FROM (SELECT lower(owner) AS owner_key, lower(name) AS name_key, min(repo_id) AS repo_id
          FROM repos GROUP BY lower(owner), lower(name)) k
    JOIN repos r ON r.repo_id = k.repo_id
),
resolved AS (
    SELECT m.*, coalesce(m.location, m.author) AS owner, rp.repo_id,
           coalesce(m.branch, rp.default_branch) AS use_branch
    FROM manifest_repos m
    LEFT JOIN repo_pick rp
      ON rp.owner_key = lower(coalesce(m.location, m.author)) AND rp.name_key = lower(m.name)
),
heads AS (
    SELECT rs.*, c.sha AS c_sha, c.message AS c_message, coalesce(c.author_login, c.author_name) AS c_author,
           c.committed_at AS c_date
    FROM resolved rs
    LEFT JOIN branches b ON b.repo_id = rs.repo_id AND b.branch = rs.use_branch
    LEFT JOIN (SELECT DISTINCT repo_id, sha, message, author_login, author_name, committed_at FROM commits) c
      ON c.repo_id = rs.repo_id AND c.sha = b.head_sha
),
release_page AS (
    SELECT * FROM (
        SELECT d.*, dense_rank() OVER (PARTITION BY repo_id ORDER BY source_pos) AS page_rank
        FROM (SELECT DISTINCT repo_id, source_pos, tag, title, body, assets, created_at, published_at
              FROM releases) d
    ) WHERE page_rank <= 30
),
release_lists AS (
    SELECT repo_id,
           list(struct_pack(id := tag, title := title, files := list_transform(assets, lambda a: a.name),
                            description := body, "date" := created_at) ORDER BY source_pos) AS rels
    FROM release_page WHERE published_at IS NOT NULL GROUP BY repo_id
),
built AS (
    SELECT h.catalog_id, h.plugin_pos, h.fork_pos, h.author, h.owner AS location, h.name,
           struct_pack(message := h.c_message, hash := h.c_sha, author := h.c_author, "date" := h.c_date) AS head,
           coalesce(rl.rels, []) AS rels,
           row_number() OVER (PARTITION BY h.catalog_id, h.author, h.name ORDER BY h.plugin_pos, h.fork_pos) AS copy
    FROM heads h
    JOIN manifest_plugins mp ON mp.catalog_id = h.catalog_id AND mp.plugin_pos = h.plugin_pos AND mp.has_repo_list
    LEFT JOIN release_lists rl ON rl.repo_id = h.repo_id
    WHERE h.c_sha IS NOT NULL
),
headers AS (SELECT DISTINCT catalog_id, snapshot_id, updated FROM snapshots),
newest AS (
    SELECT catalog_id, snapshot_id FROM headers
    WHERE catalog_id IN (SELECT catalog_id FROM manifest_plugins)
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY updated DESC, snapshot_id DESC) = 1
),
cur AS (
    SELECT f.*, row_number() OVER (PARTITION BY f.catalog_id, f.author, f.name ORDER BY f.plugin_pos, f.fork_pos) AS copy
    FROM forks f JOIN newest n USING (snapshot_id)
),
j AS (
    SELECT coalesce(b.catalog_id, c.catalog_id) AS catalog_id, coalesce(b.plugin_pos, c.plugin_pos) AS plugin_pos,
           coalesce(b.fork_pos, c.fork_pos) AS fork_pos,
           CASE WHEN c.catalog_id IS NULL THEN 'added'
                WHEN b.catalog_id IS NULL THEN 'dropped'
                WHEN b.location IS DISTINCT FROM c.location THEN 'moved'
                WHEN b.head IS DISTINCT FROM c."commit" AND b.rels IS DISTINCT FROM c.releases THEN 'head_and_releases'
                WHEN b.head IS DISTINCT FROM c."commit" THEN 'head'
                WHEN b.rels IS DISTINCT FROM c.releases THEN 'releases'
           END AS status
    FROM built b
    FULL OUTER JOIN cur c
      ON c.catalog_id = b.catalog_id AND c.author IS NOT DISTINCT FROM b.author AND c.name IS NOT DISTINCT FROM b.name
         AND c.copy = b.copy
)
SELECT j.catalog_id, n.snapshot_id, j.plugin_pos, j.fork_pos, j.status
FROM j LEFT JOIN newest n ON n.catalog_id = j.catalog_id
WHERE j.status IS NOT NULL
