"""Catalog and detail views over snapshots.

The catalog shows one row per plugin with the fork a reader should use: the
first fork by the plugin's endorsed author when endorsement is on, otherwise
the fork with the newest head commit.  Selection happens before any filter
or sort, so filtering never changes which fork is picked.

Fork selection reads the forks table once: forks meet their plugin's endorsed
author and are aggregated by plugin, in the same partitions.  Without endorsement
there is no join, and forks are combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import enum
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.functions import releases as R
from forkline.functions import text as X
from forkline.operators.ranking import number_within
from forkline.operators.snapshots import latest_snapshots, restrict_to

PLUGIN_KEY = ["snapshot_id", "plugin_pos"]
FORK_KEY = ["snapshot_id", "plugin_pos", "fork_pos"]


def latest_release(forks: DataFrame) -> DataFrame:
    """Per fork, the release with the greatest date (earlier element on ties,
    null dates oldest); all release columns null for an empty list."""
    return forks.select(*FORK_KEY,
                        R.latest_release_pos("releases").cast("int").alias("release_pos"),
                        R.latest_release_field("releases", "id").alias("release_id"),
                        R.latest_release_field("releases", "title").alias("release_title"),
                        R.latest_release_field("releases", "date").alias("release_date"))


def _fork_summary(forks: DataFrame) -> DataFrame:
    # Fields are extracted one by one so the scan reads only the commit
    # message and date and the release ids, titles and dates.
    return forks.select(*FORK_KEY, "author", "location", "name",
                        F.col("commit.message").alias("commit_message"),
                        F.col("commit.date").alias("commit_date"),
                        R.latest_release_field("releases", "id").alias("release_id"),
                        R.latest_release_field("releases", "title").alias("release_title"),
                        R.latest_release_field("releases", "date").alias("release_date"),
                        (R.release_count("releases") > 0).alias("has_releases"))


_PICK_FIELDS = ["fork_pos", "author", "location", "name", "commit_message", "commit_date",
                "release_id", "release_title", "release_date"]


def _pick_struct() -> Column:
    return F.struct(*_PICK_FIELDS)


def freshest_fork(forks: DataFrame) -> DataFrame:
    """Per plugin, the fork with the newest head commit; the lowest fork_pos
    wins a tie and null dates count as oldest."""
    picked = _freshest(forks)
    return picked.select(*PLUGIN_KEY, "pick.fork_pos", "pick.author", "pick.commit_date")


def _freshest(forks: DataFrame) -> DataFrame:
    s = _fork_summary(forks)
    order = F.struct(F.col("commit_date"), (-F.col("fork_pos")).alias("neg_pos"))
    return s.groupBy(*PLUGIN_KEY).agg(F.max_by(_pick_struct(), order).alias("pick"))


def _preferred(plugins: DataFrame, forks: DataFrame) -> DataFrame:
    """Per plugin, the first fork by its endorsed author, else the freshest, in one pass over the forks."""
    named = plugins.select(*PLUGIN_KEY, "endorsed_author")
    endorsed = F.col("author").eqNullSafe(F.col("endorsed_author"))
    s = _fork_summary(forks).join(named, PLUGIN_KEY).withColumn("endorsed", endorsed)
    order = F.struct("endorsed", F.when(~F.col("endorsed"), F.col("commit_date")).alias("date"),
                     (-F.col("fork_pos")).alias("neg_pos"))
    return s.groupBy(*PLUGIN_KEY).agg(F.max_by(_pick_struct(), order).alias("pick"), F.max("endorsed").alias("endorsed"))


def select_fork_detail(plugins: DataFrame, forks: DataFrame, use_endorsed: bool = True) -> DataFrame:
    """Every plugin row plus ``pick`` (struct of the selected fork, null when
    the plugin has no forks) and ``endorsed`` (picked by the endorsement rule)."""
    picks = _preferred(plugins, forks) if use_endorsed else _freshest(forks).withColumn("endorsed", F.lit(False))
    return (plugins.join(picks, PLUGIN_KEY, "left")
            .withColumn("endorsed", F.coalesce(F.col("endorsed"), F.lit(False))))


def select_fork(plugins: DataFrame, forks: DataFrame, use_endorsed: bool = True) -> DataFrame:
    d = select_fork_detail(plugins, forks, use_endorsed)
    return d.select(*PLUGIN_KEY, "pick.fork_pos", "pick.author", "endorsed")


CATALOG_SCHEMA = T.StructType([
    T.StructField("catalog_id", T.StringType()), T.StructField("snapshot_id", T.StringType()),
    T.StructField("plugin_pos", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("original_author", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("fork_pos", T.IntegerType()), T.StructField("fork_author", T.StringType()),
    T.StructField("commit_message", T.StringType()), T.StructField("commit_date", T.TimestampType()),
    T.StructField("release_title", T.StringType()), T.StructField("release_date", T.TimestampType()),
])

CATALOG_COLUMNS = ["catalog_id", "snapshot_id", "plugin_pos", "name", "original_author", "description",
                   "fork_pos", "fork_author", "commit_message", "commit_date", "release_title",
                   "release_date"]


def catalog_rows(plugins: DataFrame, forks: DataFrame, use_endorsed: bool = True) -> DataFrame:
    """The catalog for the given plugins and forks: one row per plugin with its
    selected fork, that fork's head commit and latest release."""
    d = select_fork_detail(plugins, forks, use_endorsed)
    return d.select("catalog_id", "snapshot_id", "plugin_pos", "name", "original_author", "description",
                    F.col("pick.fork_pos").alias("fork_pos"),
                    F.col("pick.author").alias("fork_author"),
                    F.col("pick.commit_message").alias("commit_message"),
                    F.col("pick.commit_date").alias("commit_date"),
                    F.col("pick.release_title").alias("release_title"),
                    F.col("pick.release_date").alias("release_date"))


def catalog_view(snapshots: DataFrame, plugins: DataFrame, forks: DataFrame,
                 use_endorsed: bool = True) -> DataFrame:
    """The catalog of each catalog's newest snapshot."""
    keep = restrict_to(latest_snapshots(snapshots))
    return catalog_rows(keep(plugins), keep(forks), use_endorsed)


def lookup_plugin(plugins: DataFrame, plugin_name: str) -> DataFrame:
    """Per snapshot, the first plugin (lowest plugin_pos) whose name equals
    ``plugin_name`` exactly; snapshots without one give no row."""
    hits = plugins.where(F.col("name") == F.lit(plugin_name))
    first = hits.groupBy("snapshot_id").agg(
        F.min_by(F.struct("plugin_pos", "name", "original_author", "description"), F.col("plugin_pos")).alias("p"))
    return first.select("snapshot_id", "p.plugin_pos", "p.name", "p.original_author", "p.description")


def plugin_forks(snapshots: DataFrame, plugins: DataFrame, forks: DataFrame, plugin_name: str) -> DataFrame:
    """Detail view of one named plugin in each catalog's newest snapshot: every
    fork with its links, head commit and latest release."""
    latest = latest_snapshots(snapshots)
    keep = restrict_to(latest)
    plugin = lookup_plugin(keep(plugins), plugin_name).alias("p")
    s = _fork_summary(keep(forks)).alias("f")
    joined = s.join(plugin, ["snapshot_id", "plugin_pos"], "inner").join(
        latest.select("snapshot_id", "catalog_id"), "snapshot_id", "inner")
    return joined.select(
        "catalog_id", "plugin_pos",
        F.col("p.original_author").alias("plugin_author"),
        F.col("p.description").alias("plugin_description"), *_fork_details())


def _fork_details() -> list[Column]:
    """What a detail view shows of a fork ``f``: position, names, links, head commit and latest release."""
    return [F.col("fork_pos"), F.col("f.author").alias("author"), F.col("f.name").alias("name"),
            X.repo_url(F.col("f.location"), F.col("f.name")).alias("repo_url"),
            F.col("commit_message"), F.col("commit_date"), F.col("release_title"), F.col("release_date"),
            F.when(F.col("has_releases"), X.release_url(F.col("f.author"), F.col("f.name"), F.col("release_id")))
            .alias("release_url"),
            F.col("has_releases")]


DETAIL_SCHEMA = T.StructType([
    T.StructField("catalog_id", T.StringType()), T.StructField("snapshot_id", T.StringType()),
    T.StructField("plugin_pos", T.IntegerType()), T.StructField("plugin_name", T.StringType()),
    T.StructField("plugin_author", T.StringType()), T.StructField("plugin_description", T.StringType()),
    T.StructField("fork_pos", T.IntegerType()), T.StructField("author", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("repo_url", T.StringType()),
    T.StructField("commit_message", T.StringType()), T.StructField("commit_date", T.TimestampType()),
    T.StructField("release_title", T.StringType()), T.StructField("release_date", T.TimestampType()),
    T.StructField("release_url", T.StringType()), T.StructField("has_releases", T.BooleanType()),
])


def detail_rows(plugins: DataFrame, forks: DataFrame) -> DataFrame:
    """The detail views of all plugins that can be looked up by name: every fork
    with its links, head commit and latest release.  Of plugins that share a name
    in a snapshot, the lookup finds the first; without a name it finds none."""
    first = (plugins.where(F.col("name").isNotNull()).groupBy("snapshot_id", "name")
             .agg(F.min_by(F.struct("catalog_id", "plugin_pos", "original_author", "description"), F.col("plugin_pos")).alias("p")))
    named = first.select("snapshot_id", "p.plugin_pos", "p.catalog_id", F.col("name").alias("plugin_name"),
                         F.col("p.original_author").alias("plugin_author"), F.col("p.description").alias("plugin_description"))
    joined = _fork_summary(forks).alias("f").join(named.alias("p"), PLUGIN_KEY)
    return joined.select("catalog_id", "snapshot_id", "plugin_pos", "plugin_name", "plugin_author", "plugin_description",
                         *_fork_details())


def release_history(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Every release of every fork in each catalog's newest snapshot."""
    f = restrict_to(latest_snapshots(snapshots))(forks)
    rel = f.select("catalog_id", "plugin_pos", "fork_pos", "author", "name",
                   F.posexplode("releases").alias("release_pos", "r"))
    return rel.select(
        "catalog_id", "plugin_pos", "fork_pos", "release_pos",
        F.col("r.id").alias("id"), F.col("r.title").alias("title"),
        X.release_url(F.col("author"), F.col("name"), F.col("r.id")).alias("url"),
        F.col("r.date").alias("date"),
        X.file_list(F.col("r.files")).alias("files"),
        F.col("r.description").alias("description"))


class Match(str, enum.Enum):
    """Text filter operators of the grids.  Text comparisons read null as ''."""
    CONTAINS = "contains"
    NOT_CONTAINS = "not_contains"
    EQUALS = "equals"
    NOT_EQUALS = "not_equals"
    STARTS_WITH = "starts_with"
    ENDS_WITH = "ends_with"
    IS_EMPTY = "is_empty"
    IS_NOT_EMPTY = "is_not_empty"
    IS_NULL = "is_null"
    IS_NOT_NULL = "is_not_null"


def _predicate(column: str, op: Match, needle: str | None) -> Column:
    value = F.lower(F.coalesce(F.col(column), F.lit("")))
    probe = F.lower(F.lit(needle or ""))
    if op is Match.CONTAINS:
        return F.contains(value, probe)
    if op is Match.NOT_CONTAINS:
        return ~F.contains(value, probe)
    if op is Match.EQUALS:
        return value == probe
    if op is Match.NOT_EQUALS:
        return value != probe
    if op is Match.STARTS_WITH:
        return F.startswith(value, probe)
    if op is Match.ENDS_WITH:
        return F.endswith(value, probe)
    if op is Match.IS_EMPTY:
        return F.coalesce(F.col(column), F.lit("")) == ""
    if op is Match.IS_NOT_EMPTY:
        return F.coalesce(F.col(column), F.lit("")) != ""
    if op is Match.IS_NULL:
        return F.col(column).isNull()
    return F.col(column).isNotNull()


def filter_view(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Per-column text filters combined with AND.

    A filter value is either text (case-insensitive contains) or a pair
    ``(Match, text)``.  ``%`` and ``_`` are literal.  An empty contains-text
    keeps every row.
    """
    out = df
    for column, spec in filters.items():
        if isinstance(spec, tuple):
            op, needle = Match(spec[0]), spec[1]
        else:
            op, needle = Match.CONTAINS, spec
        out = out.where(_predicate(column, op, needle))
    return out


class Columns(enum.IntFlag):
    """Optional catalog columns, one bit each; the plugin name always shows."""
    NONE = 0
    ORIGINAL_AUTHOR = 1
    FORK_AUTHOR = 2
    COMMIT_DATE = 4
    COMMIT_MESSAGE = 8
    RELEASE_TITLE = 16
    RELEASE_DATE = 32
    DESCRIPTION = 64
    ALL = 127


# Display order of the optional columns, which is not bit order.
DISPLAY_ORDER = [
    (Columns.ORIGINAL_AUTHOR, "original_author"),
    (Columns.FORK_AUTHOR, "fork_author"),
    (Columns.COMMIT_MESSAGE, "commit_message"),
    (Columns.COMMIT_DATE, "commit_date"),
    (Columns.RELEASE_TITLE, "release_title"),
    (Columns.RELEASE_DATE, "release_date"),
    (Columns.DESCRIPTION, "description"),
]


def select_columns(view: DataFrame, mask: int, keys: Sequence[str] = ("catalog_id", "plugin_pos")) -> DataFrame:
    """Keep the key columns, the name and the columns whose bit is set in ``mask``."""
    flags = Columns(mask & Columns.ALL)
    chosen = [c for bit, c in DISPLAY_ORDER if bit in flags]
    return view.select(*keys, "name", *chosen)


def has_releases(forks: DataFrame) -> DataFrame:
    n = R.release_count("releases")
    return forks.select(*FORK_KEY, n.cast("int").alias("release_count"), (n > 0).alias("has_releases"))


def order_catalog(snapshots: DataFrame, plugins: DataFrame) -> DataFrame:
    """Default catalog order: name under the Unicode root collation (nulls
    first), then list position; ``rank`` from 0 per catalog."""
    p = restrict_to(latest_snapshots(snapshots))(plugins).select("catalog_id", "plugin_pos", "name")
    ranked = number_within(p, ["catalog_id"],
                           [X.collated("name").asc_nulls_first(), F.col("plugin_pos").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def order_forks(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Default fork order of the detail view: author (collated, nulls first),
    then fork_pos; ``rank`` from 0 per plugin."""
    f = restrict_to(latest_snapshots(snapshots))(forks).select("catalog_id", "plugin_pos", "fork_pos", "author")
    ranked = number_within(f, ["catalog_id", "plugin_pos"],
                           [X.collated("author").asc_nulls_first(), F.col("fork_pos").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def sort_keys(keys: Sequence[tuple[str, str]], text_columns: Sequence[str]) -> list[Column]:
    """Sort expressions for user keys: ascending puts nulls first, descending
    nulls last; text columns compare under the Unicode root collation."""
    out = []
    for column, direction in keys:
        c = X.collated(column) if column in text_columns else F.col(column)
        out.append(c.desc_nulls_last() if direction.lower().startswith("desc") else c.asc_nulls_first())
    return out


_TEXT_COLUMNS = ["name", "original_author", "description", "fork_author", "commit_message", "release_title"]


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]], group_cols: Sequence[str],
              default_order: Sequence[Column], text_columns: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (0, 1, ... per group): the user keys first, then the
    default order, which must end in a unique key of the group."""
    order = sort_keys(keys, text_columns) + list(default_order)
    ranked = number_within(df, list(group_cols), order)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def sort_view(view: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Rank each catalog's rows by the user keys, then name and plugin_pos."""
    return sort_rows(view, keys, ["catalog_id"],
                     [X.collated("name").asc_nulls_first(), F.col("plugin_pos").asc()], _TEXT_COLUMNS)


_FORK_TEXT_COLUMNS = ["author", "name", "repo_url", "commit_message", "release_title", "release_url"]


def sort_forks(detail: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Rank the fork detail view (:func:`plugin_forks`) of each catalog by the
    user keys, then the default fork order: author, then fork_pos."""
    return sort_rows(detail, keys, ["catalog_id"],
                     [X.collated("author").asc_nulls_first(), F.col("fork_pos").asc()], _FORK_TEXT_COLUMNS)


def sort_releases(history: DataFrame, key: tuple[str, str] | None = None) -> DataFrame:
    """Rank each fork's releases (:func:`release_history`) by one user key,
    then stored order.  File lists are not sortable."""
    if key is not None and key[0] == "files":
        raise ValueError("releases cannot be sorted by their files")
    return sort_rows(history, [key] if key else [], ["catalog_id", "plugin_pos", "fork_pos"],
                     [F.col("release_pos").asc()], ["id", "title", "url", "description"])


def sorted_release_ids(releases: str, key: tuple[str, str]) -> Column:
    """Ids of a fork's releases by title, date or description; ties stay in stored order."""
    field, descending = key[0], key[1].lower().startswith("desc")
    if field not in ("title", "date", "description"):
        raise ValueError(f"releases cannot be sorted by {field}")

    def item(release: Column, place: Column) -> Column:
        value = release[field] if field == "date" else X.collated(release[field])
        return F.struct(value.isNotNull().alias("known"), value.alias("value"),
                        (-place if descending else place).alias("place"), release["id"].alias("id"))

    items = F.array_sort(F.transform(releases, item))
    return F.transform(F.reverse(items) if descending else items, lambda i: i["id"])


def browse_forks(snapshots: DataFrame, forks: DataFrame, filters: Mapping[str, object],
                 keys: Sequence[tuple[str, str]], release_sort: tuple[str, str]) -> DataFrame:
    """The fork list of every plugin in each catalog's newest snapshot,
    filtered, with ``rank`` by the user keys and each fork's release ids in
    the order of ``release_sort``."""
    f = restrict_to(latest_snapshots(snapshots))(forks)
    rows = f.select("catalog_id", "plugin_pos", "fork_pos", "author", "name",
                    F.col("commit.message").alias("commit_message"), F.col("commit.date").alias("commit_date"),
                    R.latest_release_field("releases", "title").alias("release_title"),
                    R.latest_release_field("releases", "date").alias("release_date"),
                    sorted_release_ids("releases", release_sort).alias("release_ids"))
    return sort_rows(filter_view(rows, filters), keys, ["catalog_id", "plugin_pos"],
                     [X.collated("author").asc_nulls_first(), F.col("fork_pos").asc()], _FORK_TEXT_COLUMNS)


def first_per_key(plugins: DataFrame) -> DataFrame:
    """Per snapshot and exact name, the first plugin and how many later ones repeat it."""
    return (plugins.groupBy("snapshot_id", "name")
            .agg(F.min("plugin_pos").alias("plugin_pos"), (F.count(F.lit(1)) - 1).alias("duplicates")))


def flatten_forks(plugins: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per fork beside its plugin's fields; forks without a plugin row drop."""
    p = plugins.select(*PLUGIN_KEY, F.col("name").alias("plugin_name"), "endorsed_author")
    return forks.join(p, PLUGIN_KEY, "inner").select(
        *FORK_KEY, "plugin_name", "endorsed_author", "author", "location", "name",
        F.col("commit.hash").alias("commit_hash"), F.col("commit.date").alias("commit_date"),
        R.release_count("releases").cast("int").alias("release_count"))


def _release_fields(*fields: str) -> Column:
    """The release list narrowed to ``fields`` (element by element), so the
    scan skips the others, such as long descriptions."""
    return F.arrays_zip(*[F.col("releases")[f].alias(f) for f in fields])


def flatten_releases(forks: DataFrame) -> DataFrame:
    """One row per release element, with its zero-based list position."""
    rel = forks.select(*FORK_KEY, F.posexplode(_release_fields("id", "title", "date", "files"))
                       .alias("release_pos", "r"))
    return rel.select(*FORK_KEY, F.col("release_pos").cast("int"), F.col("r.id").alias("id"),
                      F.col("r.title").alias("title"), F.col("r.date").alias("date"),
                      F.size(F.coalesce(F.col("r.files"), F.array())).cast("int").alias("file_count"))


def recent_release_feed(snapshots: DataFrame, plugins: DataFrame, forks: DataFrame,
                        now: dt.datetime, max_age: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Releases in each catalog's newest snapshot dated after ``now - max_age``."""
    keep = restrict_to(latest_snapshots(snapshots))
    narrow = forks.select("snapshot_id", "catalog_id", "plugin_pos", "fork_pos", "author", "name",
                          _release_fields("id", "date").alias("rels"))
    f = keep(narrow)
    cutoff = R._micros(now) - int(max_age / dt.timedelta(microseconds=1))
    rel = (f.select("snapshot_id", "catalog_id", "plugin_pos", "fork_pos", "author", "name",
                    F.posexplode("rels").alias("release_pos", "r"))
           .where(F.unix_micros(F.col("r.date")) > F.lit(cutoff)))
    p = keep(plugins).select(*PLUGIN_KEY, F.col("name").alias("plugin_name"))
    return rel.join(p, PLUGIN_KEY, "left").select(
        "catalog_id", "plugin_pos", "fork_pos", F.col("release_pos").cast("int"), "plugin_name", "author",
        F.col("r.id").alias("id"), F.col("r.date").alias("date"),
        X.release_url(F.col("author"), F.col("name"), F.col("r.id")).alias("url"))


_DAY_MICROS = 86_400_000_000.0


def release_cadence(snapshots: DataFrame, forks: DataFrame, now: dt.datetime) -> DataFrame:
    """Per fork of each catalog's newest snapshot: dated releases, first and
    latest release date, the median gap in days between consecutive release
    dates (mean of the middle two for an even count; null under two
    releases) and days from the latest release to ``now``.

    Everything is computed on the fork's own release list inside its row,
    so the only data movement is the semi join to the newest snapshots.
    """
    f = restrict_to(latest_snapshots(snapshots))(
        forks.select("snapshot_id", "catalog_id", "plugin_pos", "fork_pos", "author", "name",
                     F.col("releases")["date"].alias("dates")))
    micros = F.array_sort(F.transform(F.filter("dates", lambda d: d.isNotNull()), lambda d: F.unix_micros(d)))
    f = f.select("*", micros.alias("us"))
    gaps = F.array_sort(F.filter(F.transform("us", lambda x, i: x - F.get(F.col("us"), i - 1)),
                                 lambda g: g.isNotNull()))
    f = f.select("*", gaps.alias("gaps"), F.size("us").alias("n"), F.size(gaps).alias("m"))
    m = F.col("m")
    upper = F.get(F.col("gaps"), F.floor(m / 2).cast("int"))
    lower = F.get(F.col("gaps"), F.floor((m - 1) / 2).cast("int"))
    median = F.when(m > 0, (lower + upper).cast("double") / 2 / F.lit(_DAY_MICROS))
    last = F.get(F.col("us"), F.col("n") - 1)
    return f.select(
        "catalog_id", "plugin_pos", "fork_pos", "author", "name", F.col("n").cast("int").alias("release_count"),
        F.timestamp_micros(F.get(F.col("us"), 0)).alias("first_release_date"),
        F.timestamp_micros(last).alias("latest_release_date"),
        median.alias("median_gap_days"),
        ((F.lit(R._micros(now)) - last).cast("double") / F.lit(_DAY_MICROS)).alias("days_since_latest"))


def release_assets(snapshots: DataFrame, forks: DataFrame) -> DataFrame:
    """Per plugin of each catalog's newest snapshot with at least one
    release: releases across its forks, releases with no files, distinct
    file names, and file names found in releases of two or more of its forks.

    Only release ids and file lists are read.  Counts are partial
    aggregations keyed by plugin, or by (plugin, file name), so a plugin with
    very many forks is combined in parallel before each shuffle.
    """
    keep = restrict_to(latest_snapshots(snapshots))
    rel = keep(forks.select("snapshot_id", "catalog_id", "plugin_pos", "fork_pos",
                            _release_fields("id", "files").alias("rels")))
    r = rel.select("snapshot_id", "catalog_id", "plugin_pos", "fork_pos", F.explode("rels").alias("r"))
    per_plugin = r.groupBy("snapshot_id", "catalog_id", "plugin_pos").agg(
        F.count(F.lit(1)).alias("releases"),
        F.sum((F.coalesce(F.size("r.files"), F.lit(0)) <= 0).cast("long")).alias("releases_without_files"))
    files = (r.select("snapshot_id", "plugin_pos", "fork_pos", F.explode("r.files").alias("file"))
             .where(F.col("file").isNotNull())
             .groupBy("snapshot_id", "plugin_pos", "file").agg(F.countDistinct("fork_pos").alias("forks")))
    per_file = files.groupBy("snapshot_id", "plugin_pos").agg(
        F.count(F.lit(1)).alias("file_names"), F.sum((F.col("forks") >= 2).cast("long")).alias("shared_file_names"))
    out = per_plugin.join(per_file, ["snapshot_id", "plugin_pos"], "left")
    zero = F.lit(0).cast("long")
    return out.select("catalog_id", "plugin_pos", "releases", "releases_without_files",
                      F.coalesce(F.col("file_names"), zero).alias("file_names"),
                      F.coalesce(F.col("shared_file_names"), zero).alias("shared_file_names"))


def endorsement_audit(snapshots: DataFrame, plugins: DataFrame, forks: DataFrame) -> DataFrame:
    """Plugins of each newest snapshot whose endorsed author matches no fork
    author exactly, so selection falls back to the freshest fork."""
    keep = restrict_to(latest_snapshots(snapshots))
    p = keep(plugins).where(F.col("endorsed_author").isNotNull())
    f = keep(forks).select(*PLUGIN_KEY, "author")
    e = p.select(*PLUGIN_KEY, "endorsed_author")
    stats = (f.join(e, PLUGIN_KEY, "inner")
             .groupBy(*PLUGIN_KEY)
             .agg(F.count(F.lit(1)).alias("fork_count"),
                  F.max((F.col("author") == F.col("endorsed_author")).cast("int")).alias("exact"),
                  F.max((F.lower("author") == F.lower("endorsed_author")).cast("int")).alias("folded")))
    out = p.join(stats, PLUGIN_KEY, "left")
    return (out.where(F.coalesce(F.col("exact"), F.lit(0)) == 0)
            .select("catalog_id", "plugin_pos", "endorsed_author",
                    F.coalesce(F.col("fork_count"), F.lit(0)).alias("fork_count"),
                    (F.coalesce(F.col("folded"), F.lit(0)) == 1).alias("case_only_match")))
