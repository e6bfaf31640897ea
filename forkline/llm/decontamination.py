"""Benchmark decontamination: which documents hold passages of benchmark items.

A passage counts if it is as long as a window of ``WINDOW`` words of an item, or
the whole item if that is shorter.  Such passages are found by winnowing: of the
hashes of ``GRAM`` successive words, the least in each window is its fingerprint.
The choice depends on the window's own words only, so a window has the same
fingerprint in an item and in a document, and no shared passage is missed.
Fingerprints of documents and items are joined on their words, and each hit is
extended as far as the words around it agree.  Hits that stay too short are
dropped.

Documents are read once, and each keeps the fingerprints that pass a filter made
from all items.  The filter has a bounded size at any number of items.

Defined cases: words are runs of letters a to z in either case, digits and all
characters beyond ASCII.  Texts without words (null, empty, signs only) hit
nothing and items without words are found nowhere.  Items without an id aren't
looked for; items that share an id count as one.  Repeated rows are judged alike.
Other columns are ignored.  Without items or documents the result is clean or empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.llm.hashes import HashFilter, filter_of, sequence_hashes, words_of
from forkline.llm.tables import join_by_size
from forkline.llm.words import groups
from forkline.session import materialize

WINDOW = 10
GRAM = 8

#: Lower case for letters, a space for each ASCII character that is no part of a word.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32
                    for c in range(256))
_HIT = pa.struct([("gram", pa.string()), ("place", pa.int32()), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])
_HITS = "array<struct<gram:string,place:int,before:array<string>,after:array<string>>>"


def fingerprints(words: np.ndarray, owners: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the fingerprints of all windows and their hashes; no window crosses from one owner to the next."""
    hashes = sequence_hashes(words, gram)
    count = len(words) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64), hashes[:0]
    place = np.arange(count)
    for step in range(1, window - gram + 1):
        later = np.arange(step, count + step)
        place = np.where(hashes[later] <= hashes[place], later, place)
    place = np.unique(place[owners[:count] == owners[window - 1:]])
    return place, hashes[place]


def _fingerprints(texts: DataFrame, shorter: list[int], known: HashFilter | None) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words`` and the ``hits`` that pass ``known`` of every text.

    Windows have ``WINDOW`` words, and also each of the lengths in ``shorter``.
    """
    around = WINDOW - GRAM

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for start, stop in groups(texts):
                data = b" ".join((text or b"").translate(_WORD_BYTES) for text in texts[start:stop])
                words, starts, ends = words_of(data)
                bounds = np.cumsum([len(text or b"") + 1 for text in texts[start:stop]])
                owners = np.searchsorted(bounds, starts, side="right")
                firsts = np.searchsorted(owners, np.arange(stop - start + 1))
                hits = [[] for _ in range(start, stop)]
                for gram, window in [(GRAM, WINDOW), *((size, size) for size in shorter)]:
                    places, hashes = fingerprints(words, owners, gram, window)
                    for place in (places if known is None else places[known.passing(hashes)]).tolist():
                        owner = owners[place]
                        reach = around if window > gram else 0
                        low, high = max(place - reach, firsts[owner]), min(place + gram + reach, firsts[owner + 1])
                        near = data[starts[low]:ends[high - 1]].decode("utf-8", "replace").split(" ")
                        near = [word for word in near if word]
                        at = place - low
                        hits[owner].append({"gram": " ".join(near[at:at + gram]), "place": place - firsts[owner],
                                            "before": near[:at][::-1], "after": near[at + gram:]})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start),
                     pa.array(np.diff(firsts)), pa.array(hits, pa.list_(_HIT))], ["doc_id", "text_key", "n_words", "hits"])

    schema = T.StructType([texts.schema[0]]).add("text_key", "long").add("n_words", "long").add("hits", T.DataType.fromDDL(_HITS))
    return texts.mapInArrow(found, schema)


def _agreeing(one: Column, other: Column) -> Column:
    """How many words two lists have in common from their start, up to the reach of a fingerprint."""
    counts = [F.when((F.size(one) >= n) & (F.slice(one, 1, n) == F.slice(other, 1, n)), 1).otherwise(0)
              for n in range(1, WINDOW - GRAM + 1)]
    return sum(counts, F.lit(0))


def _covered(spans: Column) -> Column:
    """How many places lie in any of ``spans`` (``start``, ``end``)."""
    state = F.struct(F.lit(0).alias("count"), F.lit(0).alias("end"))
    add = lambda s, x: F.struct((s["count"] + F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("count"),
                                F.greatest(s["end"], x["end"]).alias("end"))
    return F.aggregate(F.array_sort(spans), state, add, lambda s: s["count"].cast("long"))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``) with what it shares with ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``text_key``, ``n_words``, ``spans`` (from the first word to
    the one after the last, counted from 0), ``n_hit`` (words in them) and ``items`` (ids as sorted text).
    """
    def keyed(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.col(key).alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))

    named = keyed(items.filter("item_id is not null"), "item_id").distinct()
    lengths = materialize(_fingerprints(named, [], None).select("doc_id", "text_key", "n_words"))
    shorter = sorted(r.n_words for r in lengths.filter(F.col("n_words").between(1, WINDOW - 1)).select("n_words").distinct().collect())
    whole = F.least(F.col("n_words"), F.lit(WINDOW))
    sought = materialize(_fingerprints(named, shorter, None).select(
        F.col("doc_id").cast("string").alias("item"), whole.alias("least"), F.explode("hits").alias("hit"))
        .filter((F.col("least") == WINDOW) | (F.size(F.split("hit.gram", " ")) == F.col("least")))
        .select("item", "least", F.col("hit.gram").alias("sought"), F.struct("hit.before", "hit.after").alias("around")).distinct())
    known = filter_of(_gram_hashes(sought))
    scanned = materialize(_fingerprints(keyed(docs, "doc_id"), shorter, known))
    hits = scanned.select("doc_id", "text_key", F.explode("hits").alias("hit"))
    row_bytes = 100 + F.length("sought") * 2
    pairs = join_by_size(hits, sought, F.col("hit.gram") == F.col("sought"), row_bytes=row_bytes, how="inner")
    back, on = _agreeing(F.col("hit.before"), F.col("around.before")), _agreeing(F.col("hit.after"), F.col("around.after"))
    size = F.size(F.split("sought", " "))
    spans = F.struct((F.col("hit.place") - back).alias("start"), (F.col("hit.place") + size + on).alias("end"))
    shared = (pairs.select("doc_id", "text_key", "item", "least", spans.alias("span")).filter("span.end - span.start >= least")
              .groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("spans"), F.collect_set("item").alias("items"))
              .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.array_sort("spans").alias("spans"),
                      F.array_sort("items").alias("items")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    joined = join_by_size(scanned.drop("hits"), shared, same, row_bytes=100 + 8 * F.size("spans") + 30 * F.size("items"))
    none = lambda name: F.coalesce(F.col(name), F.array().cast(shared.schema[name].dataType))
    return joined.select("doc_id", "text_key", "n_words", none("spans").alias("spans"),
                         _covered(none("spans")).alias("n_hit"), none("items").alias("items"))


def _gram_hashes(sought: DataFrame) -> DataFrame:
    """The hash of every ``sought`` sequence of words, as documents have it."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                words, _, _ = words_of(text.encode())
                found.append(sequence_hashes(words, len(words)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())], ["hash"])

    return sought.select("sought").distinct().mapInArrow(hashed, "hash long")
