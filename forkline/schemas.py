"""Table and interchange schemas.

The working layout is flat: one header row per snapshot, one row per plugin
and one row per fork, each carrying list positions (``*_pos``, zero-based)
that record the order of the published lists.  Releases stay nested inside
their fork because a fork only ever keeps one page of them.
"""

from pyspark.sql import types as T

COMMIT = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

RELEASE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("files", T.ArrayType(T.StringType())),
    T.StructField("description", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("updated", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
])

PLUGINS = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("plugin_pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("original_author", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("endorsed_author", T.StringType()),
])

FORKS = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("plugin_pos", T.IntegerType()),
    T.StructField("fork_pos", T.IntegerType()),
    T.StructField("author", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("commit", COMMIT),
    T.StructField("releases", T.ArrayType(RELEASE)),
])

MANIFEST_PLUGINS = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("plugin_pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("original_author", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("endorsed_author", T.StringType()),
    T.StructField("has_repo_list", T.BooleanType()),
])

MANIFEST_REPOS = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("plugin_pos", T.IntegerType()),
    T.StructField("fork_pos", T.IntegerType()),
    T.StructField("author", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("location", T.StringType()),
])

REPOS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("default_branch", T.StringType()),
])

BRANCHES = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("branch", T.StringType()),
    T.StructField("head_sha", T.StringType()),
])

COMMITS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("sha", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("author_login", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

RELEASES = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("source_pos", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("assets", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("published_at", T.TimestampType()),
])

SNAPSHOT_DOCS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CATALOG_DOCS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("catalog_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MANIFEST_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("catalog_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MIRROR_REPOS = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("list_pos", T.IntegerType()),
    T.StructField("owner", T.StringType()),
    T.StructField("name", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("payload", T.StringType()),
])

TABLES = {
    "snapshots": SNAPSHOTS,
    "plugins": PLUGINS,
    "forks": FORKS,
    "manifest_plugins": MANIFEST_PLUGINS,
    "manifest_repos": MANIFEST_REPOS,
    "repos": REPOS,
    "branches": BRANCHES,
    "commits": COMMITS,
    "releases": RELEASES,
    "snapshot_docs": SNAPSHOT_DOCS,
    "catalog_docs": CATALOG_DOCS,
    "manifest_docs": MANIFEST_DOCS,
    "mirror_repos": MIRROR_REPOS,
}

# Interchange JSON.  Property names are the published PascalCase names and
# are matched case-sensitively; unknown properties are ignored.
DOC_COMMIT = T.StructType([
    T.StructField("Message", T.StringType()),
    T.StructField("Hash", T.StringType()),
    T.StructField("Author", T.StringType()),
    T.StructField("Date", T.TimestampType()),
])

DOC_RELEASE = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Title", T.StringType()),
    T.StructField("FilesAttached", T.ArrayType(T.StringType())),
    T.StructField("Description", T.StringType()),
    T.StructField("Date", T.TimestampType()),
])

DOC_FORK = T.StructType([
    T.StructField("Author", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("LatestCommit", DOC_COMMIT),
    T.StructField("Releases", T.ArrayType(DOC_RELEASE)),
])

DOC_PLUGIN = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("OriginalAuthor", T.StringType()),
    T.StructField("Forks", T.ArrayType(DOC_FORK)),
    T.StructField("Description", T.StringType()),
    T.StructField("EndorsedAuthor", T.StringType()),
])

SNAPSHOT_DOCUMENT = T.StructType([
    T.StructField("PluginDescriptions", T.ArrayType(DOC_PLUGIN)),
    T.StructField("Updated", T.TimestampType()),
    T.StructField("ModelVersion", T.StringType()),
])

MANIFEST_REPOSITORY = T.StructType([
    T.StructField("Author", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Branch", T.StringType()),
    T.StructField("Location", T.StringType()),
])

MANIFEST_DOCUMENT = T.StructType([
    T.StructField("Plugins", T.ArrayType(T.StructType([
        T.StructField("Name", T.StringType()),
        T.StructField("OriginalAuthor", T.StringType()),
        T.StructField("Repositories", T.ArrayType(MANIFEST_REPOSITORY)),
        T.StructField("Description", T.StringType()),
        T.StructField("EndorsedAuthor", T.StringType()),
    ]))),
])
