"""Snapshot build: enrich catalog manifests with landed upstream metadata.

A manifest lists plugins and, per plugin, repositories given by author and
name, optionally with an owner (``location``) and a branch.  Building a
snapshot resolves every listed repository against the landed ``repos``
table (owner and name, ignoring case, lowest ``repo_id`` on ambiguity),
follows its branch to the head commit, and attaches one page of published
releases.  A repository that fails any step is dropped from the snapshot and
listed with the step that failed.

Scale notes.  Upstream lookups run on the *distinct* (repository, branch)
keys, so the large commit and release tables are joined once per key, not
once per manifest row; popular repositories listed by many catalogs only
fan out at the final keyed join, where adaptive execution splits skewed
partitions.  The release page is a ``dense_rank`` limit, which Spark runs as
a partial top-k before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.operators.snapshots import EXPECTED_MODEL_VERSION

DEFAULT_PAGE_SIZE = 30

REPO_KEY = ["catalog_id", "plugin_pos", "fork_pos"]

REASON_REPOSITORY = "repository"
REASON_BRANCH = "branch"
REASON_COMMIT = "commit"
REASON_NO_LIST = "no repository list"


def _owner():
    return F.coalesce(F.col("location"), F.col("author"))


def pick_repositories(repos: DataFrame) -> DataFrame:
    """One landed repository per case-folded (owner, name): the lowest repo_id."""
    pick = F.min_by(F.struct("repo_id", "default_branch"), F.col("repo_id"))
    return (repos.groupBy(F.lower("owner").alias("owner_key"), F.lower("name").alias("name_key"))
            .agg(pick.alias("r"))
            .select("owner_key", "name_key", "r.repo_id", "r.default_branch"))


def resolve_defaults(manifest_repos: DataFrame, repos: DataFrame) -> DataFrame:
    """Every manifest repository with its owner (location, else author; an
    empty location stays empty), matched repo_id (null when none) and branch
    (manifest branch, else the repository's default)."""
    m = manifest_repos.withColumn("owner", _owner())
    # Joined on a struct: on the plain keys Spark would reuse their grouping, and
    # then couldn't split the rows of a popular repository over tasks.
    found = (pick_repositories(repos).where("owner_key is not null and name_key is not null")
             .select(F.struct("owner_key", "name_key").alias("repository"), "repo_id", "default_branch"))
    keyed = m.withColumn("repository", F.struct(F.lower("owner").alias("owner_key"), F.lower("name").alias("name_key")))
    joined = keyed.join(found, "repository", "left")
    return joined.withColumn("branch", F.coalesce(F.col("branch"), F.col("default_branch"))).drop("repository")


def resolve_repositories(manifest_repos: DataFrame, repos: DataFrame) -> DataFrame:
    """Manifest repositories that match a landed repository."""
    r = resolve_defaults(manifest_repos, repos).where(F.col("repo_id").isNotNull())
    return r.select(*REPO_KEY, "author", "name", "repo_id", "default_branch")


def project_commits(commits: DataFrame) -> DataFrame:
    """Snapshot commit values, one per (repo_id, sha): author is the account
    login, else the git author name; the date is the commit time."""
    c = commits.dropDuplicates(["repo_id", "sha"])
    return c.select("repo_id", F.col("sha").alias("hash"), "message",
                    F.coalesce("author_login", "author_name").alias("author"),
                    F.col("committed_at").alias("date"))


def first_release_page(releases: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rows among the ``page_size`` smallest distinct source positions of each
    repository, drafts included (they use up page slots); copies collapse."""
    order = Window.partitionBy("repo_id").orderBy("source_pos")
    page = (releases.withColumn("__page_rank", F.dense_rank().over(order))
            .where(F.col("__page_rank") <= page_size).drop("__page_rank"))
    return page.dropDuplicates(["repo_id", "source_pos"])


def published_releases(releases: DataFrame) -> DataFrame:
    """Snapshot release values of published releases; the date is the
    creation time, files are the asset names in order."""
    r = releases.dropDuplicates(["repo_id", "source_pos"]).where(F.col("published_at").isNotNull())
    return r.select("repo_id", "source_pos", *release_fields())


def release_fields():
    return [F.col("tag").alias("id"), F.col("title").alias("title"),
            F.transform(F.col("assets"), lambda a: a["name"]).alias("files"),
            F.col("body").alias("description"), F.col("created_at").alias("date")]


def release_lists(releases: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Per repository, its published releases from the first page, in source order."""
    page = first_release_page(releases, page_size).where(F.col("published_at").isNotNull())
    item = F.struct(F.col("source_pos"), F.struct(*release_fields()).alias("r"))
    return (page.groupBy("repo_id")
            .agg(F.array_sort(F.collect_list(item)).alias("__items"))
            .select("repo_id", F.transform("__items", lambda x: x["r"]).alias("releases")))


def upstream_heads(keys: DataFrame, branches: DataFrame, commits: DataFrame) -> DataFrame:
    """For distinct (repo_id, branch) keys: the branch head sha (null when the
    branch is missing) and the head commit struct (null when missing)."""
    kb = keys.join(branches.select("repo_id", "branch", "head_sha"), ["repo_id", "branch"], "left")
    c = commits.select("repo_id", F.col("sha").alias("head_sha"), "message", "author_login", "author_name",
                       "committed_at")
    kc = kb.join(c, ["repo_id", "head_sha"], "left").dropDuplicates(["repo_id", "branch", "head_sha"])
    commit = F.when(F.col("committed_at").isNotNull(), F.struct(
        F.col("message").alias("message"), F.col("head_sha").alias("hash"),
        F.coalesce("author_login", "author_name").alias("author"), F.col("committed_at").alias("date")))
    return kc.select("repo_id", "branch", "head_sha", commit.alias("commit"))


def resolve_manifest(manifest_repos: DataFrame, repos: DataFrame, branches: DataFrame, commits: DataFrame,
                     releases: DataFrame | None = None, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every manifest repository with its resolution: owner, repo_id, branch,
    head_sha, commit, releases (when ``releases`` is given) and
    ``failed_step`` (null when the fork resolves)."""
    r = resolve_defaults(manifest_repos, repos)
    keys = r.where(F.col("repo_id").isNotNull()).select("repo_id", "branch").distinct()
    payload = upstream_heads(keys, branches, commits)
    if releases is not None:
        lists = release_lists(releases, page_size)
        payload = payload.join(lists, "repo_id", "left").withColumn(
            "releases", F.coalesce(F.col("releases"), F.array().cast("array<struct<id:string,title:string,"
                                                                     "files:array<string>,description:string,"
                                                                     "date:timestamp>>")))
    out = r.join(payload, ["repo_id", "branch"], "left")
    step = (F.when(F.col("repo_id").isNull(), F.lit(REASON_REPOSITORY))
            .when(F.col("head_sha").isNull(), F.lit(REASON_BRANCH))
            .when(F.col("commit").isNull(), F.lit(REASON_COMMIT)))
    return out.withColumn("failed_step", step)


def resolve_heads(manifest_repos: DataFrame, repos: DataFrame, branches: DataFrame,
                  commits: DataFrame) -> DataFrame:
    """Forks whose branch and head commit exist, with that commit's fields."""
    r = resolve_manifest(manifest_repos, repos, branches, commits).where(F.col("failed_step").isNull())
    return r.select(*REPO_KEY, "repo_id", "branch", F.col("head_sha").alias("sha"),
                    F.col("commit.message").alias("message"), F.col("commit.author").alias("commit_author"),
                    F.col("commit.date").alias("commit_date"))


def attach_releases(manifest_repos: DataFrame, repos: DataFrame, releases: DataFrame,
                    page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every resolved fork with the ids and dates of its published releases
    from one page, in source order; empty lists when it has none."""
    r = resolve_repositories(manifest_repos, repos)
    lists = release_lists(releases, page_size)
    lists = lists.select(F.struct("repo_id").alias("repository"), "releases")
    j = r.join(lists, F.struct("repo_id") == F.col("repository"), "left")
    rel = F.coalesce(F.col("releases"), F.array())
    return j.select(*REPO_KEY, "repo_id",
                    F.transform(rel, lambda x: x["id"]).cast("array<string>").alias("release_ids"),
                    F.transform(rel, lambda x: x["date"]).cast("array<timestamp>").alias("release_dates"))


def fork_activity(manifest_repos: DataFrame, repos: DataFrame, commits: DataFrame, now: dt.datetime,
                  window: dt.timedelta) -> DataFrame:
    """For every listed fork whose repository is found: its commits, those
    younger than ``window`` at ``now``, distinct authors and the last commit.

    Commits are combined per author before they are per repository, so the
    busiest repository is spread over tasks.
    """
    listed = resolve_repositories(manifest_repos, repos).select(*REPO_KEY, "repo_id")
    per_author = (commits.join(listed.select("repo_id").distinct(), "repo_id", "left_semi")
                  .select("repo_id", "sha", "committed_at", F.coalesce("author_login", "author_name").alias("author"))
                  .dropDuplicates(["repo_id", "sha"])
                  .groupBy("repo_id", "author")
                  .agg(F.count("*").alias("commits"), F.count_if(F.col("committed_at") > F.lit(now - window)).alias("recent"),
                       F.max("committed_at").alias("last")))
    per_repo = per_author.groupBy("repo_id").agg(
        F.sum("commits").alias("commits"), F.sum("recent").alias("recent_commits"),
        F.count("author").alias("contributors"), F.max("last").alias("last_commit"))
    per_repo = per_repo.select(F.struct("repo_id").alias("repository"), "commits", "recent_commits", "contributors", "last_commit")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("commits", "recent_commits", "contributors")]
    return listed.join(per_repo, F.struct("repo_id") == F.col("repository"), "left").select(
        *REPO_KEY, "repo_id", *counts, "last_commit")


def built_forks(manifest_repos: DataFrame, repos: DataFrame, branches: DataFrame, commits: DataFrame,
                releases: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Resolved forks in snapshot shape (author, location, name, commit, releases)."""
    r = resolve_manifest(manifest_repos, repos, branches, commits, releases, page_size)
    return (r.where(F.col("failed_step").isNull())
            .select(*REPO_KEY, "author", F.col("owner").alias("location"), "name", "commit", "releases"))


def unresolved_forks(manifest_plugins: DataFrame, manifest_repos: DataFrame, repos: DataFrame,
                     branches: DataFrame, commits: DataFrame) -> DataFrame:
    """Manifest repositories the build drops, with the first failing step,
    plus plugins whose repository list is null."""
    r = resolve_manifest(manifest_repos, repos, branches, commits).where(F.col("failed_step").isNotNull())
    repos_failed = r.select(*REPO_KEY, "author", "name", F.col("failed_step").alias("reason"))
    no_list = manifest_plugins.where(~F.col("has_repo_list")).select(
        "catalog_id", "plugin_pos", F.lit(None).cast("int").alias("fork_pos"),
        F.col("original_author").alias("author"), F.col("name"), F.lit(REASON_NO_LIST).alias("reason"))
    return repos_failed.unionByName(no_list)


def nest_snapshot(manifest_plugins: DataFrame, forks: DataFrame) -> DataFrame:
    """Built forks nested under their plugins in manifest order.  Plugins with
    a null repository list drop; those whose forks all failed keep empty lists."""
    items = (forks.groupBy("catalog_id", "plugin_pos")
             .agg(F.array_sort(F.collect_list(F.struct("fork_pos", "author"))).alias("__f")))
    p = manifest_plugins.where(F.col("has_repo_list"))
    j = p.join(items, ["catalog_id", "plugin_pos"], "left")
    f = F.coalesce(F.col("__f"), F.array())
    return j.select("catalog_id", "plugin_pos", "name",
                    F.transform(f, lambda x: x["fork_pos"]).cast("array<int>").alias("fork_positions"),
                    F.transform(f, lambda x: x["author"]).cast("array<string>").alias("fork_authors"))


def build_coverage(manifest_plugins: DataFrame, manifest_repos: DataFrame, repos: DataFrame,
                   branches: DataFrame, commits: DataFrame) -> DataFrame:
    """Per catalog: listed repositories, how many resolve, how many fail at
    each step, and plugins left without a list or without any built fork.

    Every count is a map-side combined aggregation keyed by catalog, so a
    catalog holding most of the rows is summed in parallel before the
    shuffle.
    """
    r = resolve_manifest(manifest_repos, repos, branches, commits)

    def failed(step):
        return F.sum((F.col("failed_step") == step).cast("long")).alias(f"failed_{step}")

    repo_counts = r.groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("listed_repositories"),
        F.sum(F.col("failed_step").isNull().cast("long")).alias("resolved"),
        failed(REASON_REPOSITORY), failed(REASON_BRANCH), failed(REASON_COMMIT))
    built = r.where(F.col("failed_step").isNull()).select("catalog_id", "plugin_pos").distinct()
    plugin_flags = (manifest_plugins.select("catalog_id", "plugin_pos", "has_repo_list")
                    .join(built.withColumn("__built", F.lit(True)), ["catalog_id", "plugin_pos"], "left"))
    plugin_counts = plugin_flags.groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("plugins"),
        F.sum((~F.col("has_repo_list")).cast("long")).alias("plugins_without_list"),
        F.sum((F.col("has_repo_list") & F.col("__built").isNull()).cast("long")).alias("plugins_without_forks"))
    out = plugin_counts.join(repo_counts, "catalog_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "catalog_id", "plugins", "plugins_without_list", "plugins_without_forks",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["listed_repositories", "resolved", f"failed_{REASON_REPOSITORY}", f"failed_{REASON_BRANCH}",
           f"failed_{REASON_COMMIT}"]])


def manifest_duplicate_forks(manifest_repos: DataFrame) -> DataFrame:
    """(author, name) keys listed more than once in a catalog's manifest."""
    return (manifest_repos.groupBy("catalog_id", "author", "name")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.array_sort(F.collect_set("plugin_pos")).alias("plugin_positions"))
            .where(F.col("occurrences") > 1))


def read_manifest(manifest_plugins: DataFrame, manifest_repos: DataFrame) -> DataFrame:
    """Manifest rows in nested form: each plugin with its ordered repository
    list; null when the manifest's list was null, empty when it was empty."""
    item = F.struct("fork_pos", F.struct("author", "name", "branch", "location").alias("r"))
    lists = (manifest_repos.groupBy("catalog_id", "plugin_pos")
             .agg(F.array_sort(F.collect_list(item)).alias("__r")))
    j = manifest_plugins.join(lists, ["catalog_id", "plugin_pos"], "left")
    repos_col = F.when(F.col("has_repo_list"),
                       F.transform(F.coalesce(F.col("__r"), F.array()), lambda x: x["r"]))
    return j.select("catalog_id", "plugin_pos", "name", "original_author", "description", "endorsed_author",
                    repos_col.cast("array<struct<author:string,name:string,branch:string,location:string>>")
                    .alias("repositories"))


def snapshot_id_at(catalog_id, updated):
    """Snapshot ids are document paths: ``catalogs/<catalog>/snapshot-<time>.json``."""
    return F.concat(F.lit("catalogs/"), catalog_id, F.lit("/snapshot-"), F.date_format(updated, "yyyy-MM-dd'T'HHmm"), F.lit(".json"))


def snapshot_id_for(catalog_id, updated: dt.datetime):
    """The id of a catalog's snapshot of one given time (see :func:`snapshot_id_at`)."""
    stamp = updated.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H%M")
    return F.concat(F.lit("catalogs/"), catalog_id, F.lit(f"/snapshot-{stamp}.json"))


def build_snapshot_tables(manifest_plugins: DataFrame, forks: DataFrame, updated: dt.datetime,
                          version: str = EXPECTED_MODEL_VERSION) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Header, plugin and fork tables of one new snapshot per catalog, from
    built forks.  Plugins with a null repository list are left out; plugins
    whose forks all failed stay, without forks."""
    ts = F.lit(updated.astimezone(dt.timezone.utc)).cast("timestamp")
    catalogs = manifest_plugins.select("catalog_id").distinct()
    headers = catalogs.select("catalog_id", snapshot_id_for(F.col("catalog_id"), updated).alias("snapshot_id"),
                              ts.alias("updated"), F.lit(version).alias("model_version"))
    plugins = manifest_plugins.where(F.col("has_repo_list")).select(
        "catalog_id", snapshot_id_for(F.col("catalog_id"), updated).alias("snapshot_id"), "plugin_pos", "name",
        "original_author", "description", "endorsed_author")
    fork_rows = forks.select("catalog_id", snapshot_id_for(F.col("catalog_id"), updated).alias("snapshot_id"),
                             "plugin_pos", "fork_pos", "author", "location", "name", "commit", "releases")
    # Forks of plugins without a repository list cannot exist; keep only listed plugins' forks.
    fork_rows = fork_rows.join(plugins.select("snapshot_id", "plugin_pos"), ["snapshot_id", "plugin_pos"],
                               "left_semi")
    return headers, plugins, fork_rows


def build_rows(forks: DataFrame) -> DataFrame:
    """Flat view of built forks (commit fields and release ids)."""
    return forks.select(*REPO_KEY, "author", "location", "name",
                        F.col("commit.message").alias("commit_message"), F.col("commit.hash").alias("commit_hash"),
                        F.col("commit.author").alias("commit_author"), F.col("commit.date").alias("commit_date"),
                        F.transform("releases", lambda r: r["id"]).alias("release_ids"))
