"""Personal data in texts: e-mail addresses, network addresses, card and phone numbers.

Two generators propose every stretch of text that could be or hold one.  Fixed
formats are looked for inside the proposals; what they find always counts.
Boosted trees score the proposals by their form and by the characters before
them, to recognise writings that miss a format by little.  They learn from all
documents: what has a fixed format is rewritten as such near misses, and
proposals without a format are the counterexamples.  Some of these are personal
data themselves, so those with the form of a near miss are left out.  The score
that selects is the one that does best on near misses and counterexamples kept
back from learning, by precision and recall together.  Proposals that look the
same to the trees are counted first and learned from once, with their number as
weight.

All of it is made of DataFrame functions: arrays of spans stay in their
document's row, so texts are never shuffled.

Defined cases: a null text has no personal data.  Spans of one kind don't
overlap.  Offsets count code points.  Rows are handled one by one, so repeated
rows and other columns don't matter; a column ``spans`` is replaced.  If no document has a fixed format, nothing
is found.  If there are no counterexamples, all proposals count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.tables import unit_hash

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
CONTEXT = 12
BLOCK = 256

#: Every fixed format lies within one of these stretches, which end where none of its characters follow.
MAIL_STRETCH = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9._%+@-]*+"
NUMBER_STRETCH = r"\(?[0-9+][\x20().0-9+-]*+"
#: Possessive repeats keep Java from recursing once per repeat.
FORMATS = {
    # A match begins with its run of characters or where the last one ended; to try the others would take the square of a run's length.
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Near misses of each format, as replacements made one after the other.
_NO_PLUS, _NO_CODE, _NO_BRACKETS = (r"^\+", ""), (r"^\+[0-9]+[\x20.-]*(?=[0-9(])", ""), (r"[()]", "")
NEAR_MISSES = {
    "email": [[("@", "@@")], [(r"\.(?=[^.]*$)", "..")]],
    "ip": [[(r"\.", "-")]],
    "card": [[(r"[\x20-]", ""), (r"([0-9]{4})(?=[0-9])", f"$1{mark}")] for mark in (".", "  ", " - ")],
    "phone": [[_NO_PLUS], [_NO_CODE]] + [[cut, _NO_BRACKETS, (r"[\x20.-]+", mark)] for cut in (_NO_PLUS, _NO_CODE) for mark in (" ", "-", ".")],
}
FEATURES = ("mail", "length", "digits", "groups", "longest", "plus", "dots", "hyphens", "brackets", "letter_before", "letter_after")


def _scan(steps: Column, start: Column) -> Column:
    """The sums of the steps before each one, from ``start`` on."""
    return F.aggregate(
        steps, F.struct(start.cast("int").alias("at"), F.expr("cast(array() as array<int>)").alias("seen")),
        lambda s, step: F.struct((s["at"] + step).alias("at"), F.concat(s["seen"], F.array(s["at"])).alias("seen")),
        lambda s: s["seen"])


def sums_before(steps: Column) -> Column:
    """Like :func:`_scan` from 0, in blocks, so that long arrays aren't copied once per element."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(steps, b * BLOCK + 1, F.lit(BLOCK)))
    starts = _scan(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)), F.lit(0))
    summed = F.flatten(F.zip_with(blocks, starts, _scan))
    return F.when(F.size(steps) > 0, summed).otherwise(F.expr("cast(array() as array<int>)"))


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``: where it is (``at``), what was ``found`` and the text ``before`` it up to the last match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    steps = F.zip_with(found, between, lambda f, b: F.length(f) + F.length(b))
    return F.transform(F.arrays_zip(found.alias("found"), between.alias("before"), sums_before(steps).alias("sum")),
                       lambda m: F.struct((m["sum"] + F.length(m["before"])).alias("at"), m["found"].alias("found"), m["before"].alias("before")))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def value(place: Column) -> Column:
        digit = F.substring(number, F.length(number) - place, F.lit(1)).cast("int") * (place % 2 + 1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def holds(kind: str, found: Column) -> Column:
    """Whether a match of a format is within its limits."""
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits(found)).between(16, 19), passes_luhn(digits(found))).otherwise(False)
    if kind == "phone":
        return F.length(digits(found)).between(8, 15)
    return F.lit(True)


def formats_in(stretches: Column, kind: str) -> Column:
    """Spans of one fixed format within stretches."""
    def spans(stretch: Column) -> Column:
        valid = F.filter(matches(stretch["found"], FORMATS[kind]), lambda m: holds(kind, m["found"]))
        return F.transform(valid, lambda m: F.struct(
            F.lit(kind).alias("kind"), (stretch["at"] + m["at"]).cast("long").alias("start"),
            (stretch["at"] + m["at"] + F.length(m["found"])).cast("long").alias("end")))

    likely = F.filter(stretches, lambda s: s["found"].rlike(FORMATS[kind]))
    return F.flatten(F.transform(likely, spans))


def propose(docs: DataFrame) -> DataFrame:
    """``docs`` with the stretches of each text (``mails``, ``numbers``) and the fixed formats in them (``spans``)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.expr("cast(array() as array<struct<at:int,found:string,before:string>>)")
    numbers = F.filter(matches(text, NUMBER_STRETCH), lambda m: F.length(m["found"]) >= 7)
    return (docs.withColumn("mails", F.when(text.contains("@"), matches(text, MAIL_STRETCH)).otherwise(none))
            .withColumn("numbers", F.when(text.rlike("[0-9+][ ().0-9+-]{6}"), numbers).otherwise(none))
            .withColumn("spans", F.concat(*[formats_in(F.col("mails" if kind == "email" else "numbers"), kind) for kind in KINDS])))


def candidates(docs: DataFrame) -> Column:
    """What the trees see of each proposal: its span, its features and whether a fixed format is in it."""
    def features(stretch: Column, mail: bool) -> Column:
        found = F.regexp_replace(stretch["found"], r"[^A-Za-z0-9]+$", "")
        start, end = stretch["at"].cast("long"), (stretch["at"] + F.length(found)).cast("long")
        groups = F.filter(F.split(found, "[^0-9]+"), lambda g: g != "")
        count = lambda pattern: F.regexp_count(found, F.lit(pattern))
        values = [F.lit(float(mail)), F.length(found), count("[0-9]"), F.size(groups),
                  F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), count(r"\+"), count(r"\."), count("-"), count("[()]"),
                  F.right(stretch["before"], F.lit(1)).rlike(r"\p{L}").cast("int"),
                  F.right(stretch["before"], F.lit(CONTEXT)).rlike(r"\p{L}{2}\W*$").cast("int")]
        return F.struct(start.alias("start"), end.alias("end"), *[v.cast("double").alias(n) for n, v in zip(FEATURES, values)],
                        F.exists(docs["spans"], lambda s: (s["start"] < end) & (s["end"] > start)).alias("known"))

    return F.concat(F.transform(docs["mails"], lambda s: features(s, True)), F.transform(docs["numbers"], lambda s: features(s, False)))


@dataclass(frozen=True)
class Trees:
    """Boosted trees as nested (feature, threshold, left, right) or a leaf's value, with the lowest score that selects."""

    roots: tuple
    threshold: float

    def score(self, candidate: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(candidate[FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))

        return sum((value(root) for root in self.roots), F.lit(0.0))


def _nested(node, weight: float):
    if node.numDescendants() == 0:
        return float(node.prediction()) * weight
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _nested(node.leftChild(), weight), _nested(node.rightChild(), weight)


def known_values(docs: DataFrame) -> Column:
    """The fixed formats in each text with the characters before them."""
    return F.transform(docs["spans"], lambda s: F.struct(
        s["kind"].alias("kind"), F.substring(docs["text"], s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")).alias("value"),
        F.right(F.substring(docs["text"], F.lit(1), s["start"].cast("int")), F.lit(CONTEXT)).alias("before")))


def near_misses(found: DataFrame) -> DataFrame:
    """What the trees see of fixed formats (see :func:`known_values`), each rewritten in all ways that miss its format."""
    def rewritten(kind: str) -> Column:
        def one(steps: list[tuple[str, str]]) -> Column:
            value = F.col("value")
            for pattern, replacement in steps:
                value = F.regexp_replace(value, pattern, replacement)
            return value

        return F.array(*[one(steps) for steps in NEAR_MISSES[kind]])

    ways = F.coalesce(*[F.when(F.col("kind") == kind, rewritten(kind)) for kind in KINDS])
    rows = propose(found.select(F.explode(F.array_distinct(ways)).alias("found"), "before").select(F.concat("before", "found").alias("text")))
    # The proposal that reaches the end of the text is the near miss; others come from what stood before it.
    last = F.filter(candidates(rows), lambda c: ~c["known"] & (c["end"] == F.length("text")))
    return rows.select(F.explode(last).alias("c")).select("c.*")


def best_cut(scores: list[tuple[float, int, int]]) -> float:
    """The score from which up precision and recall are best together (F1), from (score, near misses, others) rows."""
    total, right, wrong, best = sum(row[1] for row in scores), 0, 0, (0.0, 0.0)
    for score, near, others in sorted(scores, reverse=True):
        right, wrong = right + near, wrong + others
        best = max(best, (2 * right / (right + wrong + total), score), key=lambda b: b[0])
    return best[1]


def fit(docs: DataFrame) -> Trees | None:
    """Boosted trees from the proposals in all documents."""
    def counted(candidates: DataFrame, label: float) -> DataFrame:
        part = unit_hash(F.lit(6), "start", "end", *FEATURES) < 0.7
        return candidates.groupBy(*FEATURES, part.alias("learned")).agg(F.count(F.lit(1)).alias("number")).withColumn("label", F.lit(label))

    proposed = propose(docs.select("text"))
    # Kept without the texts, which are searched only once.
    seen = proposed.select(known_values(proposed).alias("formats"), F.filter(candidates(proposed), lambda c: ~c["known"]).alias("others")).cache()
    near = counted(near_misses(seen.select(F.explode("formats").alias("f")).select("f.*")), 1.0).cache()
    others = counted(seen.select(F.explode("others").alias("c")).select("c.*"), 0.0)
    form = list(FEATURES[:-2])
    forms = near.union(others.join(near.select(*form).distinct(), form, "left_anti").select(*near.columns)).cache()
    learned, kept_back = forms.filter("learned"), forms.filter("not learned")
    labels = {row.label for row in learned.select("label").distinct().collect()}
    if labels == {0.0, 1.0}:
        boosting = GBTClassifier(featuresCol="features", labelCol="label", weightCol="number", maxIter=10, maxDepth=3, seed=1)
        model = boosting.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(learned))
        roots = tuple(_nested(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights))
        scored = kept_back.groupBy(Trees(roots, 0.0).score(F.struct(*FEATURES)).alias("score")).agg(
            F.sum(F.col("label") * F.col("number")).cast("long"), F.sum((1 - F.col("label")) * F.col("number")).cast("long"))
        trees = Trees(roots, best_cut([tuple(row) for row in scored.collect()]))
    else:
        trees = Trees((), 0.0) if 1.0 in labels else None
    forms.unpersist()
    near.unpersist()
    seen.unpersist()
    return trees


def find_personal_data(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """``docs`` with the spans of all personal data, by kind and start: ``kind``, ``start``, ``end``."""
    columns = [F.col("document")[c].alias(c) for c in docs.columns if c != "spans"]
    proposed = propose(docs.select("text", F.struct("*").alias("document")))
    if trees is None:
        return proposed.select(*columns, "spans")
    selected = F.filter(candidates(proposed), lambda c: ~c["known"] & (trees.score(c) >= trees.threshold))
    more = F.transform(selected, lambda c: F.struct(F.lit(OTHER).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return proposed.select(*columns, F.concat("spans", F.array_sort(more)).alias("spans"))
