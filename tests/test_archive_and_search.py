"""The document archive reads back what was stored; the search index follows new snapshots."""

import os

import pytest

import oracle
from builders import at, fork, frames, header, plugin, release
from landed import data_dir
from forkline.operators import archive as A
from forkline.operators import search as S
from forkline.plans import documents
from forkline.sources.tables import Tables


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_archived_documents_read_back_and_states_are_stored_once(spark, scratch, table_set):
    root = os.path.join(data_dir(), table_set)
    counted = oracle.rows_of_spark(documents.archive_documents(spark, root, scratch))
    usable = A.usable_documents(Tables(spark, root).catalog_docs)
    assert oracle.rows_of_spark(A.read_back(spark, scratch)) == oracle.rows_of_spark(usable.select("fetch_id", "doc"))
    seen, expected = set(), []
    for row in sorted(usable.collect(), key=lambda r: (r.fetched_at, r.fetch_id)):
        states = [repr(f) for p in row.doc.PluginDescriptions for f in (p and p.Forks) or []]
        expected.append((row.fetch_id, row.catalog_id, row.snapshot_id, len(states), len(set(states) - seen)))
        seen.update(states)
    assert counted == sorted(expected, key=repr)
    stored = spark.read.parquet(f"{scratch}/states")
    assert stored.count() == stored.select("state_id").distinct().count() == len(seen)
    assert oracle.rows_of_spark(documents.archive_documents(spark, root, scratch)) == counted
    assert spark.read.parquet(f"{scratch}/states").count() == len(seen)


def test_the_index_takes_up_only_newer_snapshots(spark, scratch):
    tables = frames(spark, [header("s1", at(9)), header("other", at(9), catalog_id="b")],
                    [plugin("s1", 0, "Loot 100%"), plugin("other", 0, "Map", catalog_id="b"), plugin("s2", 0, "Maps", description=None)],
                    [fork("s1", 0, 0, "ann", "loot"), fork("s2", 0, 3, "ann", "loot_map"), fork("s2", 0, 1, "LOO", "t")])
    assert S.update_index(*tables, scratch).count() == 2
    find = lambda *searches: [tuple(r) for r in S.search(spark, scratch, searches).orderBy("search", "catalog_id").collect()]
    assert find("LOOT", "0%", "_") == [("0%", "cat", 0, "Loot 100%", True, []), ("LOOT", "cat", 0, "Loot 100%", True, [0])]
    newer = tables[0].unionByName(spark.createDataFrame([header("s2", at(1))], tables[0].schema))
    assert [r.snapshot_id for r in S.update_index(newer, *tables[1:], scratch).collect()] == ["s2"]
    assert find("loot", "map") == [("loot", "cat", 0, "Maps", False, [3]), ("map", "b", 0, "Map", True, []), ("map", "cat", 0, "Maps", True, [3])]
    assert S.update_index(newer, *tables[1:], scratch).count() == 0


def test_a_task_of_the_index_holds_a_bounded_part_of_the_texts(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "TASK_CHARACTERS", 50)
    words = [f"word{i:03}" for i in range(40)]
    snapshots, plugins, forks = frames(spark, [header("s1", at(9))], [plugin("s1", 0, "Loot")],
                                       [fork("s1", 0, i, word, word, releases=[release("v1", at(9), word)]) for i, word in enumerate(words)])
    # Only grouped texts would have to be held.
    assert "Aggregate" not in S.searchable_texts(plugins, forks)._jdf.queryExecution().optimizedPlan().toString()
    S.update_index(snapshots, plugins, forks, scratch)
    grams = spark.read.parquet(f"{scratch}/grams")
    texts = [r.text for r in spark.read.parquet(f"{scratch}/texts").collect()]
    assert sorted(r.gram for r in grams.collect()) == sorted({text[i:i + 3] for text in texts for i in range(len(text) - 2)})
    assert len(grams.inputFiles()) > 8
    assert [tuple(r) for r in S.search(spark, scratch, ["RD03"]).collect()] == [("RD03", "cat", 0, "Loot", False, list(range(30, 40)))]
