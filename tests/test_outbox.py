"""The outbox: payloads stored in send order, reruns replacing their own
snapshot partitions, and the whole update job setting bad documents aside."""

import json
import os

import oracle
from landed import data_dir
from forkline.plans import changes, documents


def test_outbox_rerun_replaces_instead_of_doubling(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")
    first = oracle.rows_of_spark(changes.write_outbox(spark, root, out=scratch))
    again = oracle.rows_of_spark(changes.write_outbox(spark, root, out=scratch))
    assert first and first == again
    keys = [(r[1], r[2]) for r in again]
    assert len(keys) == len(set(keys))


def test_outbox_messages_follow_send_order(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")
    rows = changes.write_outbox(spark, root, out=scratch).collect()
    per_snapshot = {}
    for r in rows:
        per_snapshot.setdefault(r.snapshot_id, {})[r.batch_no] = json.loads(r.payload)
    for batches in per_snapshot.values():
        assert sorted(batches) == list(range(len(batches)))
        last = batches[len(batches) - 1]["embeds"][-1]
        assert set(last) == {"title", "color"}
        assert all(len(b["embeds"]) == 10 for n, b in batches.items() if n < len(batches) - 1)
        assert batches[0]["content"] and all(b["content"] == "" for n, b in batches.items() if n > 0)
