"""Benchmark passages, phrases and Merkle proofs against brute-force versions."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkline.llm import decontamination, hashes, merkle, phrases, queries

ODD_TEXTS = [None, "", " \n\t ", "one", "w " * 30_000, "one", "É é ß 12 x-y", "\x1c a\x00b"]


def words_of(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_passages_are_those_that_brute_force_finds(spark):
    random.seed(3)
    some = lambda count: " ".join(random.choice("alpha Beta gamma, delta. Épsilon zeta7".split()) for _ in range(count))
    items = [(i, some(random.choice((1, 3, 8, 9, 10, 11, 30)))) for i in range(40)] + [(50, None), (51, "..."), (None, some(12)), (3, some(14))]
    texts = [some(random.randint(0, 60)) + "\n" + (random.choice(items)[1] or "")[3:] + some(4) for _ in range(150)] + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "x"), (None, texts[3], "x")],
                                 "doc_id long, text string, item string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, bench).collect()}
    assert len(found) == len(texts) + 1
    for number, text in enumerate(texts):
        own, hit, ids = words_of(text), set(), set()
        for item, other in items:
            sought = words_of(other)
            size = min(len(sought), 10)
            windows = {tuple(sought[i:i + size]) for i in range(len(sought) - size + 1)} if size and item is not None else set()
            for i in range(len(own) - size + 1 if windows else 0):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item))
        row = found[number]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(ids)), text
    assert {r.n_hit for r in decontamination.find_passages(docs, bench.limit(0)).collect()} == {0}
    assert decontamination.find_passages(docs.limit(0), bench).count() == 0


def test_phrases_are_those_that_brute_force_counts(spark):
    random.seed(6)
    passage = "the New york times, said on monday. That the mayor of New\tyork  city was here\n" * 3
    texts = [(None if i % 7 == 0 else "en" if i % 2 else "de", " ".join(random.choice(
        ("new york", "city", "of", "the", "a.", "ü", passage)) for _ in range(random.randint(0, 40)))) for i in range(120)]
    texts += [("en", t) for t in ODD_TEXTS] + texts[:5]
    docs = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(texts)], "doc_id long, lang string, text string, size string")
    counts, words = defaultdict(Counter), Counter()
    for lang, text in texts:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(" ".join(own[i:i + n]) for n in range(1, 6) for i in range(len(own) - n + 1))
    expected, least = [], 30
    for lang, own in counts.items():
        frequent, rows = {p: a for p, a in own.items() if " " in p and a >= least}, []
        for phrase, a in frequent.items():
            if any(len(p) > len(phrase) and f" {phrase} " in f" {p} " and b >= a for p, b in frequent.items()):
                continue
            parts, cuts = phrase.split(" "), []
            for k in range(1, len(parts)):
                l, r = own[" ".join(parts[:k])], own[" ".join(parts[k:])]
                cuts.append((1000 * a * words[lang] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            rows.append((-score, -a, phrase.encode(), lang, phrase, a, l, r, words[lang], score))
        expected += [(lang, rank, *row[4:]) for rank, row in enumerate(sorted(rows)[:25], 1) for lang in [row[3]]]
    found = [tuple(r) for r in phrases.mine(docs, least=least, most=25).collect()]
    assert len(expected) > 20 and sorted(found) == sorted(expected)
    assert phrases.mine(docs.limit(0)).count() == 0


def test_filters_pass_all_their_hashes_and_hardly_any_other(spark):
    some = hashes.mixed(np.arange(60_000, dtype=np.uint64))
    known, others = some[:10_000], some[10_000:]
    kept = hashes.filter_of(spark.createDataFrame([(int(h),) for h in known.view(np.int64)], "hash long"))
    assert kept.passing(known).all() and kept.passing(others).mean() < 0.005
    short = known & np.uint64((1 << hashes.HASH_BITS) - 1)
    assert kept.passing(short).all() and not kept.passing(known[:0]).size
    assert not hashes.filter_of(spark.createDataFrame([], "hash long")).passing(others).any()


def test_equal_passages_share_their_chunks(spark):
    random.seed(1)
    passage = " ".join(f"w{random.randint(0, 500)}" for _ in range(3000))
    docs = spark.createDataFrame([(i, "en", f"own start {i} {passage} {i} own end") for i in range(50)], "doc_id long, lang string, text string")
    chunks = phrases.parse(docs, 16).cache()
    assert chunks.filter("times = 50").count() > 100 and chunks.count() < 300


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def proofs(rows):
    """Leaf, subroot, root and siblings by row number, worked out level by level."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves, up = [sha(*map(field, row)) for row in rows], defaultdict(list)

    def reduce(nodes):  # nodes: (digest, row numbers below)
        while len(nodes) > 1:
            runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
            for run in runs:
                for i, (_, below) in enumerate(run):
                    for number in below:
                        up[number] += [d for j, (d, _) in enumerate(run) if j != i]
            nodes = [(sha(*[d for d, _ in run]), [n for _, below in run for n in below]) for run in runs]
        return nodes[0]

    trees = defaultdict(list)
    for number, row in enumerate(rows):
        trees[row[1]].append((row[0] is not None, row[0] or 0, leaves[number], number))
    tops = {source: reduce([(leaf, [n]) for *_, leaf, n in sorted(own)]) for source, own in trees.items()}
    root, _ = reduce([tops[s] for s in sorted(tops, key=lambda s: (s is not None, (s or "").encode()))])
    return {n: (leaves[n], top, root, sha(*up[n])) for top, below in tops.values() for n in below}


@pytest.mark.parametrize("count", [1, 2, 4, 95])
def test_proofs_are_those_of_a_tree_built_by_hand(spark, tmp_path, count):
    random.seed(count)
    rows = [(i * 7 % 101, random.choice((None, "b", "b", "b", "ä", "z", "")), random.choice((None, "en")), i, f"é{i}\n" if i % 3 else None)
            for i in range(count)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected, found = proofs(rows), {r.doc_id: r for r in queries.prove_documents(spark, str(tmp_path)).collect()}
    assert len(found) == count
    for number, row in enumerate(rows):
        r = found[row[0]]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == expected[number]
        damaged = zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None
        assert r.verified == (not damaged) == (r.folded_root == r.root)


def test_repeated_rows_and_unknown_ids_have_their_own_proofs(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, None, "x"), (2, "b", None)]
    leaves = spark.createDataFrame(rows, "id long, place string, proof_of string").withColumn("leaf", merkle.digest(F.col("id"), F.col("proof_of")))
    proven = merkle.prove(leaves, "place", "id").withColumn("ok", merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert [r.ok for r in proven.collect()] == [True] * 5
    assert merkle.prove(leaves.limit(0), "place", "id").count() == 0
