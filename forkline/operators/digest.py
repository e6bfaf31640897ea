"""Change digests: ordered display cards and chat message payloads.

Reported forks (from :mod:`forkline.operators.diff`) become one card each.
Cards are ordered by plugin name, new forks before changed ones, then author
and fork name; a closing footer embed is appended to every non-empty digest
and the embeds are packed, ten per message, into JSON payloads.  Only the
first message of a digest carries the header text.

Ordering a digest is a numbering inside one snapshot, which may be a very
large group, so it uses :func:`forkline.operators.ranking.number_within`
rather than a single-partition window.  Messages are then grouped by
(snapshot, batch number): every group holds at most ten embeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.functions import text as X
from forkline.operators.diff import COMMIT_AND_RELEASE, NEW_FORK, RELEASE
from forkline.operators.ranking import number_within

# Embeds per message allowed by the chat service; the footer counts as one.
EMBEDS_PER_MESSAGE = 10
# Colour of the closing footer embed.
FOOTER_COLOR = 1127128
DEFAULT_HEADER = ("**Automated digest of plugin fork updates.** "
                  "Links and text come from third-party repositories; review them before use.")
DEFAULT_FOOTER = "Generated from the plugin catalog snapshots; open the catalog for the full plugin list"

FIELD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("inline", T.BooleanType()),
])
EMBED = T.StructType([
    T.StructField("author", T.StructType([T.StructField("name", T.StringType()),
                                          T.StructField("url", T.StringType())])),
    T.StructField("fields", T.ArrayType(FIELD)),
    T.StructField("title", T.StringType()),
    T.StructField("color", T.IntegerType()),
])


def attach_plugin(reported: DataFrame, plugins: DataFrame) -> DataFrame:
    """Add the plugin (of the new snapshot) of each reported fork:
    ``plugin_name`` and ``plugin_author``; null when no plugin row exists."""
    p = plugins.select("snapshot_id", "plugin_pos", F.col("name").alias("plugin_name"),
                       F.col("original_author").alias("plugin_author"))
    return reported.join(p, ["snapshot_id", "plugin_pos"], "left")


def group_changes_by_plugin(reported: DataFrame) -> DataFrame:
    """Per (snapshot, plugin position): counts of new and changed forks."""
    is_new = (F.col("kind") == NEW_FORK).cast("long")
    return (reported.groupBy("snapshot_id", "plugin_pos")
            .agg(F.sum(is_new).alias("new_count"), F.sum(1 - is_new).alias("changed_count")))


def merge_plugin_changes(reported: DataFrame) -> DataFrame:
    """Per (snapshot, plugin position): new and changed fork positions, ascending."""
    new_pos = F.when(F.col("kind") == NEW_FORK, F.col("fork_pos"))
    changed_pos = F.when(F.col("kind") != NEW_FORK, F.col("fork_pos"))
    return (reported.groupBy("snapshot_id", "plugin_pos")
            .agg(F.array_sort(F.collect_list(new_pos)).alias("new_fork_positions"),
                 F.array_sort(F.collect_list(changed_pos)).alias("changed_fork_positions")))


def newest_added_release(reported: DataFrame) -> DataFrame:
    """For forks reported with releases, the newest reported release."""
    return (reported.where(F.col("kind").isin(RELEASE, COMMIT_AND_RELEASE))
            .select("snapshot_id", "plugin_pos", "fork_pos",
                    F.col("card_release.id").alias("release_id"),
                    F.col("card_release.title").alias("release_title"),
                    F.col("card_release.date").alias("release_date")))


def card_counts(reported: DataFrame) -> DataFrame:
    """Reported rows per snapshot pair (map-side combined)."""
    return (reported.groupBy("catalog_id", "snapshot_id", "old_snapshot_id")
            .agg(F.count(F.lit(1)).alias("card_count")))


def has_updates(pairs: DataFrame, reported: DataFrame) -> DataFrame:
    """Per comparable pair: how many forks are reported and whether any is."""
    counts = card_counts(reported).select("snapshot_id", "card_count")
    out = pairs.select("snapshot_id", "old_snapshot_id").join(counts, "snapshot_id", "left")
    n = F.coalesce(F.col("card_count"), F.lit(0)).cast("long")
    return out.select("snapshot_id", "old_snapshot_id", n.alias("card_count"), (n > 0).alias("has_updates"))


def digest_order() -> list[Column]:
    """Digest order: plugin name, plugin position, new forks first, author,
    fork name, fork position.  Text under the Unicode root collation, nulls first."""
    return [X.collated("plugin_name").asc_nulls_first(), F.col("plugin_pos").asc(),
            (F.col("kind") == NEW_FORK).desc(),
            X.collated("author").asc_nulls_first(), X.collated("name").asc_nulls_first(),
            F.col("fork_pos").asc()]


def order_digest(with_plugin: DataFrame) -> DataFrame:
    """Number each digest's cards from 0 (column ``rank``)."""
    return number_within(with_plugin, ["snapshot_id"], digest_order(), name="rank")


def _field(name: Column, value: Column, inline: bool = True) -> Column:
    return F.struct(name.alias("name"), value.alias("value"), F.lit(inline).alias("inline"))


def card_fields(release_owner: str = "mixed") -> Column:
    """The card's fields, in slot order, dropping absent or empty ones.

    ``release_owner`` picks the owner in release links: ``"mixed"`` uses the
    location for new forks and the author otherwise; ``"location"`` always
    uses the location.
    """
    is_new = F.col("kind") == NEW_FORK
    rel = F.col("card_release")
    has_rel = rel.isNotNull()
    spacer = _field(F.lit(X.SPACER), F.lit(X.SPACER))
    fork_link = X.link(F.concat(X._text("location"), F.lit("/"), X._text("name")),
                       X.repo_url(F.col("location"), F.col("name")))
    slot1 = _field(F.when(is_new, F.lit("__New__ Fork")).otherwise(F.lit("Fork")), fork_link)
    shows_commit = F.col("kind") != RELEASE
    slot3 = F.when(shows_commit, _field(F.lit("Last Commit Date"), X.epoch_tag(F.col("commit.date")))) \
        .otherwise(_field(F.lit("Last Release Date"), X.epoch_tag(rel["date"])))
    subject = X.code_block(X.strip_backticks(X.first_line(F.col("commit.message"))))
    slot4 = F.when(shows_commit, _field(F.lit("Last Commit Message"), subject, inline=False))
    slot5 = F.when(has_rel, _field(F.lit("New Latest Release"), X.code_block(X.strip_backticks(rel["title"]))))
    slot6 = F.when(has_rel, spacer)
    owner = F.col("location") if release_owner == "location" else F.when(is_new, F.col("location")).otherwise(F.col("author"))
    slot7 = F.when(has_rel, _field(F.lit("Release Tag"),
                                   X.link(rel["id"], X.release_url(owner, F.col("name"), rel["id"]))))
    slots = F.array(slot1, spacer, slot3, slot4, slot5, slot6, slot7)
    return F.filter(slots, lambda f: f.isNotNull()
                    & (F.coalesce(f["name"], F.lit("")) != "")
                    & (F.coalesce(f["value"], F.lit("")) != ""))


def card_embed(release_owner: str = "mixed") -> Column:
    author = F.struct(X.author_label(F.col("author")).alias("name"),
                      X.owner_url(F.col("location")).alias("url"))
    return F.struct(author.alias("author"), card_fields(release_owner).alias("fields"),
                    F.lit(None).cast("string").alias("title"),
                    F.lit(None).cast("int").alias("color")).cast(EMBED)


def change_digest(ordered: DataFrame, release_owner: str = "mixed") -> DataFrame:
    """One display card per reported fork, with its digest rank."""
    return ordered.select("catalog_id", "snapshot_id", "old_snapshot_id", "plugin_pos", "fork_pos",
                          "plugin_name", "kind", "rank", card_embed(release_owner).alias("card"))


def append_footer(reported: DataFrame) -> DataFrame:
    """Per non-empty digest: card count, embed count and the footer's index and colour."""
    c = card_counts(reported)
    return c.select("snapshot_id", F.col("card_count"), (F.col("card_count") + 1).alias("embed_count"),
                    F.col("card_count").alias("footer_index"), F.lit(FOOTER_COLOR).alias("footer_color"))


def index_rows(ordered: DataFrame) -> DataFrame:
    """Embeds of every non-empty digest numbered from 0: cards in digest
    order, then the footer; ``batch_no`` is the message each lands in."""
    cards = ordered.select("snapshot_id", F.col("rank").alias("embed_index"), "plugin_pos", "fork_pos",
                           F.lit(False).alias("is_footer"))
    footers = card_counts(ordered).select(
        "snapshot_id", F.col("card_count").alias("embed_index"), F.lit(None).cast("int").alias("plugin_pos"),
        F.lit(None).cast("int").alias("fork_pos"), F.lit(True).alias("is_footer"))
    return cards.unionByName(footers).withColumn(
        "batch_no", F.floor(F.col("embed_index") / EMBEDS_PER_MESSAGE).cast("long"))


def batch_embeds(reported: DataFrame) -> DataFrame:
    """One row per message of every non-empty digest: embed count and whether
    it carries the header (first) or the footer (last)."""
    c = card_counts(reported).withColumn("embeds", F.col("card_count") + 1)
    n_batches = F.floor((F.col("embeds") + EMBEDS_PER_MESSAGE - 1) / EMBEDS_PER_MESSAGE).cast("long")
    b = c.select("snapshot_id", "embeds", F.explode(F.sequence(F.lit(0).cast("long"), n_batches - 1)).alias("batch_no"),
                 n_batches.alias("n_batches"))
    count = F.least(F.lit(EMBEDS_PER_MESSAGE).cast("long"), F.col("embeds") - F.col("batch_no") * EMBEDS_PER_MESSAGE)
    return b.select("snapshot_id", "batch_no", count.cast("int").alias("embed_count"),
                    (F.col("batch_no") == 0).alias("has_header"),
                    (F.col("batch_no") == F.col("n_batches") - 1).alias("has_footer"))


def digest_messages(cards: DataFrame, header: str = DEFAULT_HEADER,
                    footer: str = DEFAULT_FOOTER) -> DataFrame:
    """Message payloads: cards plus the footer, ten embeds per message, as
    JSON ``{content, embeds}``; the header text only on message 0.

    ``cards`` come from :func:`change_digest`; the footer's index is the
    card count of the digest, counted from the same (materialised) cards.
    """
    footer_embed = F.struct(F.lit(None).alias("author"), F.lit(None).alias("fields"),
                            F.lit(footer).alias("title"), F.lit(FOOTER_COLOR).alias("color")).cast(EMBED)
    footers = card_counts(cards).select("catalog_id", "snapshot_id", F.col("card_count").alias("embed_index"),
                                           footer_embed.alias("embed"))
    embeds = cards.select("catalog_id", "snapshot_id", F.col("rank").alias("embed_index"),
                          F.col("card").alias("embed")).unionByName(footers)
    batched = embeds.withColumn("batch_no", F.floor(F.col("embed_index") / EMBEDS_PER_MESSAGE).cast("long"))
    grouped = (batched.groupBy("catalog_id", "snapshot_id", "batch_no")
               .agg(F.array_sort(F.collect_list(F.struct("embed_index", "embed"))).alias("items")))
    content = F.when(F.col("batch_no") == 0, F.lit(header)).otherwise(F.lit(""))
    payload = F.to_json(F.struct(content.alias("content"),
                                 F.transform("items", lambda x: x["embed"]).alias("embeds")))
    return grouped.select("catalog_id", "snapshot_id", "batch_no", payload.alias("payload"))
