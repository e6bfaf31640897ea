"""Each operator against a brute-force version or an exact round trip, on small rows that include odd ones."""

import random
import re
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkline.llm import fertility, language, lines, mixing, neighbours, packing, pii, quality, secrets, simhash
from forkline.llm.components import components
from forkline.llm.tables import join_by_size

LONG = " ".join(f"word{i % 700}" for i in range(30_000))
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, LONG), (6, "one"), (6, "one"), (None, "no id here"), (None, None)]


def test_mix_shares_the_corpus_by_weight_and_stops_at_three_times_a_source(spark, docs):
    rows = [(i, "a b c d", "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    planned = mixing.plan_mix(docs(*rows)).cache()
    sources = {r.source: r for r in planned.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert sum(r.target for r in sources.values()) == pytest.approx(12_000)
    assert all(r.target <= 3 * r.size + 1e-6 and abs(r.taken - r.target) < 0.15 * r.target for r in sources.values())
    assert sources[None].target == pytest.approx(min(3 * sources[None].size, 5 / 2 * sources["b"].target), rel=0.01)
    assert planned.select("doc_id", "copies").exceptAll(mixing.plan_mix(docs(*rows)).select("doc_id", "copies")).isEmpty()


def test_mix_of_odd_rows_keeps_columns(docs):
    table = docs(*ODD)
    assert mixing.mix_sources(table).columns == table.columns
    assert mixing.plan_mix(table).count() == len(ODD)
    assert mixing.plan_mix(table.limit(0)).count() == 0


def test_pack_round_trip(docs, vocabulary):
    from tokenizers import Tokenizer

    file = vocabulary("word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    texts = {1: "It's a Test. ÉTÉ, <|endoftext|> x!. 12.5", 2: None, 3: "", 4: LONG, 5: "Straße. ½. a\x1cb"}
    pieces = packing.pack(docs(*texts.items()), file, window=512).orderBy("doc_id", "start").collect()
    for doc_id, text in texts.items():
        own = [p for p in pieces if p.doc_id == doc_id]
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled.values())[1:] == [512] * (len(filled) - 1)
    assert packing.pack(docs(*texts.items()).limit(0), file).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(-5, -7), (-5, -7), (9, 9)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(61)) and all(found[i] == 100 for i in range(100, 180)) and found[-5] == found[-7] == -7


def test_gray_index_connects_what_brute_force_connects():
    random_bits = np.random.default_rng(4)
    values = random_bits.integers(0, 1 << 62, 60, dtype=np.uint64)
    for _ in range(5):  # families of near copies
        flips = np.uint64(1) << random_bits.integers(0, 63, len(values), dtype=np.uint64)
        values = np.unique(np.concatenate((values, values ^ flips)))[:900]
    one, other = simhash.GrayIndex(np.zeros(len(values), np.int64), values, 3).link()
    group = {int(v): int(v) for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in zip(one.tolist(), other.tolist()):
        group[root(a)] = root(b)
    ours = {v: root(v) for v in group}
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    assert all(ours[int(values[i])] == ours[int(values[j])] for i, j in np.argwhere(near))
    assert all(min(np.bitwise_count(np.uint64(a) ^ np.uint64(v)) for v in values if int(v) != a) <= 3 for a in one.tolist())


@pytest.mark.parametrize("max_bits", [2, 3])
def test_split_nodes_lose_no_link(spark, max_bits):
    random.seed(7)
    values = [random.getrandbits(64) for _ in range(20)]
    for _ in range(400):
        values.append(random.choice(values) ^ sum(1 << random.randrange(64) for _ in range(random.randint(1, 5))) % 2**64)
    values = np.unique(np.array(values, np.uint64))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "f long")
    groups = []
    for most in (5, 10_000):
        linked = {r.node: r.component for r in components(simhash.link_fingerprints(table, max_bits, most)).collect()}
        groups.append([linked.get(int(v), int(v)) for v in values.view(np.int64)])
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= max_bits)
    assert groups[0] == groups[1] and all(groups[0][i] == groups[0][j] for i, j in near) and len(set(groups[0])) > 5


def test_simhash_groups_copies_and_keeps_one(docs):
    text = " ".join(f"term{i}" for i in range(400))
    table = docs((90, text), (30, text), (70, text + " "), (5, "something else entirely written here"), *ODD)
    groups = {(r.doc_id, r.text_key): r.component_id for r in simhash.group_documents(table).collect()}
    assert {v for (d, _), v in groups.items() if d in (90, 30, 70)} == {30}
    kept = simhash.keep_first_of_groups(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 4, 5, 5, 30]
    assert simhash.group_documents(table.limit(0)).count() == 0


def test_secret_automaton_matches_regexes():
    random.seed(5)
    reader = secrets.compile_rules([r.pattern for r in secrets.BASE_RULES]).reader()
    parts = ["password", "SECRET", "token", "api_key", "AKIA", "=", ":", " ", '"', "abc", "0123456789abcdef", "ABCD0123", "-", "x", "\n"]
    for _ in range(4000):  # made-up fragments of credentials
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 12))).encode()
        expected = sorted((n, *m.span()) for n, r in enumerate(secrets.BASE_RULES) for m in re.finditer(r.pattern.encode(), text))
        assert sorted(reader.find(text)) == expected, text


def test_secret_offsets_count_code_points(docs):
    # Made-up credentials.
    table = docs((21, "é password = hunter22!"), (22, "token: abc"), *ODD[:5])
    found = {r.doc_id: [tuple(s) for s in r.s] for r in table.select("doc_id", secrets.find_secrets(F.col("text")).alias("s")).collect()}
    assert found[21] == [("assign", 2, 21)] and found[22] == found[3] == found[5] == []


def test_personal_data_matches_regexes(docs):
    # Made-up addresses and numbers.
    texts = ["", "mail a.b@c.example, or x@y", "call +1 (763) 555-9330. 1.2.3.4.5 and 300.1.1.1", "4111 1111 1111 1111 é 4111-1111-1111-1112",
             "7a@b@c.de 5 7bob@x.org x@y.zz_q@w.ee", "1 " * 4000, "1.2.3.4 " * 900]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.find_personal_data(docs(*enumerate(texts), (99, None)), None).collect()}
    for number, text in enumerate(texts):
        spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(v) < 256 for v in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) * (1 + i % 2) for i, c in enumerate(re.sub(r"\D", "", m[0])[::-1])]
            if 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in digits) % 10 == 0:
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert found[number] == spans, text[:60]
    assert found[99] == []


def test_personal_data_in_a_very_long_word(docs):
    # Made-up addresses after words that would take hours if every letter could begin a match.
    table = docs((1, "a" * 1_000_000 + "@ " + "b" * 1_000_000 + "@c.example")).withColumn("mails", F.lit(7)).withColumn("spans", F.lit(8))
    found = pii.find_personal_data(table, None)
    assert found.columns == table.columns and [tuple(s) for s in found.first().spans] == [("email", 1_000_002, 2_000_012)]


def test_personal_data_that_misses_a_format_by_little(docs):
    # Made-up numbers: phone numbers with and without a plus sign, and others that are no personal data.
    random.seed(4)
    phone = lambda: f"({random.randint(200, 999)}) 555-{random.randint(1000, 9999)}"
    full = [(i, f"call +1 {phone()} today") for i in range(60)]
    bare = [(100 + i, f"call {phone()} today") for i in range(60)]
    plain = [(200 + i, f"part {random.randint(10**8, 10**9 - 1)} of 20{i % 30 + 10}-0{i % 9 + 1}-1{i % 9}") for i in range(60)]
    for table in (docs(*full, *bare, *plain), docs(*full, *bare)):
        found = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.find_personal_data(table, pii.fit(table)).collect()}
        assert all(found[i] == [("phone", 5, 22)] for i, _ in full)
        assert all(found[i] == [("other", 5, 19)] for i, _ in bare)
        assert not any(found.get(i) for i, _ in plain)


def test_personal_data_is_learned_from_every_document(docs):
    # Made-up phone numbers; only one of many documents shows the format with a plus sign.
    table = docs(*((i, f"note {i}") for i in range(20_000)), (20_000, "call +1 (763) 555-9330 today"), (20_001, "call (612) 555-1234 today"))
    found = pii.find_personal_data(table, pii.fit(table)).filter(F.size("spans") > 0).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == {20_000: [("phone", 5, 22)], 20_001: [("other", 5, 19)]}


def test_repeated_lines_keep_the_earliest(docs):
    line = "the quick brown fox jumps over the lazy dog"
    table = docs((1, f"{line}\nshort"), (2, f"{line}\nown line"), (3, line.replace("quick", "slow") + "\nshort\n"), (4, line + " again"),
                 (5, line.replace("brown fox", "red cat")), (8, None), (9, ""))
    kept = {r.doc_id: (r.text, r.n_chars) for r in lines.remove_repeated_lines(table).collect()}
    assert kept == {1: (f"{line}\nshort", 49), 2: ("own line", 8), 3: ("", 0), 4: ("", 0), 5: (line.replace("brown fox", "red cat"), 41), 8: (None, 0), 9: ("", 0)}
    assert lines.remove_repeated_lines(docs(*ODD)).count() == len(ODD)


def test_repeated_rows_keep_lines_that_have_near_copies_elsewhere(docs):
    line = "the quick brown fox jumps over the lazy dog"
    other = "seven small boats left the old harbour before dawn"
    table = docs((1, line), (1, line), (2, line.replace("quick", "slow")), (None, other), (None, other), (None, other + " today"))
    kept = sorted(r.text for r in lines.remove_repeated_lines(table).collect() if r.text)
    assert kept in ([other, other, line, line], [other + " today", line, line])


def test_documents_with_many_repeated_lines_are_not_broadcast(docs, monkeypatch):
    monkeypatch.setattr(lines, "join_by_size", partial(join_by_size, limit=10_000))
    for repeats, broadcast in ((50, True), (5000, False)):
        cleaned = lines.remove_repeated_lines(docs((1, "one line\n" * repeats + "end")))
        assert ("strategy=broadcast" in cleaned._jdf.queryExecution().optimizedPlan().toString()) == broadcast
        assert cleaned.first().text == "one line\nend"


def test_fertility_counts_and_verdicts(docs, vocabulary):
    prose = "The committee met on Tuesday to discuss the new library, which opens in spring and will hold forty thousand books for all readers in town."
    table = docs((1, prose), (2, "# a #\nx y\nx y\n"), (3, "go stop " * 40), *[(10 + i, t) for i, (_, t) in enumerate(ODD)])
    file = vocabulary("piece_bpe_32k.model")
    m = {r.doc_id: r.m for r in table.select("doc_id", fertility.measure(F.col("text"), file).alias("m")).collect()}
    assert (m[2].n_words, m[2].word_chars, m[2].n_symbols, m[2].n_dup_lines) == (7, 7, 2, 1)
    assert m[3].n_repeat_words == 80 and m[1].n_repeat_words == 0 and m[10].n_words == 0
    assert 1 in {r.doc_id for r in fertility.keep_fitting(table, file).collect()} and 3 not in {r.doc_id for r in fertility.keep_fitting(table, file).collect()}


def test_quality_and_language_on_held_out_texts(spark, docs):
    random.seed(2)
    words = {"en": "the of and to in that with from have this".split(), "de": "der die und das nicht mit sich auf ein zu".split()}
    rows = [(i, " ".join(random.choices(words["en" if i % 2 else "de"], k=40)).upper() if i % 3 == 0 else
             " ".join(random.choices(words["en" if i % 2 else "de"], k=40)), None) for i in range(400)]
    table = docs(*rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 3 != 0).cast("int").alias("quality"))
    model = quality.train(quality.sample_features(table, labels, "quality"))
    scored = table.filter("doc_id >= 300").select((F.col("doc_id") % 3 != 0).alias("good"), quality.score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.good for r in scored]) > 0.95
    learned = language.fit(table.filter("doc_id < 300"))
    found = table.select("lang", language.predict(F.col("text"), learned).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in found)
    odd = docs(*ODD, (50, "12 !")).select("doc_id", "text", language.predict(F.col("text"), learned).alias("p"), quality.score(F.col("text"), model).alias("s")).collect()
    assert all((r.p.lang == "und") == (not re.search("[a-z]", r.text or "")) and 0 <= r.s <= 1 for r in odd)


def test_language_of_copies_is_learned(docs):
    table = docs(*[(i, f"the word {i} and that" if i < 200 else "der die und das nicht") for i in range(2200)])
    table = table.withColumn("lang", F.when(F.col("doc_id") < 200, "en").otherwise("de"))
    assert set(language.fit(table, sample_texts=20).languages) == {"en", "de"}


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 16)).round(3)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    found = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 10)
    by = {}
    for r in found.orderBy("query_id", "rank").collect():
        by.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, ids in by.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(ids))
    assert len(by) == 60 and hits >= 0.9 * 600
