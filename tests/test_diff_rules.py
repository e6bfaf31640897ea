"""Comparison rules, one case per situation the digest must (not) report."""

import datetime as dt

import pytest

from builders import NOW, at, commit, fork, frames, header, plugin, release
from forkline.operators import diff as D

OLD, NEW = "s1", "s2"
HEADERS = [header(OLD, at(8)), header(NEW, at(1))]


def run(spark, old_forks, new_forks, headers=HEADERS):
    s, _, f = frames(spark, headers, [], old_forks + new_forks)
    rows = D.diff_snapshots(s, f, NOW).collect()
    return {(r.author, r.name): r for r in rows}


def pair(old_kwargs, new_kwargs, key=("alice", "tool")):
    return ([fork(OLD, 0, 0, *key, **old_kwargs)], [fork(NEW, 0, 0, *key, **new_kwargs)])


def test_key_only_in_new_snapshot_is_a_new_fork_with_latest_release_of_any_age(spark):
    old = [fork(OLD, 0, 0, "bob", "tool")]
    new = [fork(OLD.replace("1", "2"), 0, 0, "bob", "tool"),
           fork(NEW, 0, 1, "carol", "tool", releases=[release("v1", at(400)), release("v0", at(500))])]
    out = run(spark, old, new)
    assert set(out) == {("carol", "tool")}
    r = out[("carol", "tool")]
    assert r.kind == "new_fork" and r.latest_release_id == "v1" and r.recent_release_ids == []
    assert r.commit_hash == "h0"


def test_key_only_in_old_snapshot_is_never_reported(spark):
    assert run(spark, [fork(OLD, 0, 0, "bob", "gone")], []) == {}


def test_renamed_fork_is_new(spark):
    out = run(spark, [fork(OLD, 0, 0, "bob", "tool")], [fork(NEW, 0, 0, "bob", "tool2")])
    assert out[("bob", "tool2")].kind == "new_fork"


@pytest.mark.parametrize("field", ["message", "hash", "author", "date_backwards"])
def test_any_commit_field_change_is_a_commit(spark, field):
    base = dict(sha="h1", date=at(5), message="m", author="a")
    changed = dict(base)
    if field == "message":
        changed["message"] = "other"
    elif field == "hash":
        changed["sha"] = "h2"
    elif field == "author":
        changed["author"] = "b"
    else:
        changed["date"] = at(30)
    old, new = pair({"head": commit(**base)}, {"head": commit(**changed)})
    out = run(spark, old, new)
    assert out[("alice", "tool")].kind == "commit"
    assert out[("alice", "tool")].commit_hash == changed["sha"]


def test_recent_new_release_is_a_release(spark):
    old, new = pair({"releases": [release("v1", at(60))]},
                    {"releases": [release("v2", at(2)), release("v1", at(60))]})
    r = run(spark, old, new)[("alice", "tool")]
    assert r.kind == "release" and r.commit_hash is None
    assert r.latest_release_id == "v2" and r.recent_release_ids == ["v2"]


def test_commit_and_release_give_one_row(spark):
    old, new = pair({"releases": [release("v1", at(60))], "head": commit("h1", at(9))},
                    {"releases": [release("v2", at(2)), release("v1", at(60))], "head": commit("h2", at(1))})
    out = run(spark, old, new)
    assert len(out) == 1 and out[("alice", "tool")].kind == "commit_and_release"


def test_age_boundary(spark):
    exactly = NOW - dt.timedelta(days=30)
    just_inside = exactly + dt.timedelta(microseconds=1)
    future = NOW + dt.timedelta(days=3)
    cases = {"exact": exactly, "inside": just_inside, "future": future}
    for label, date in cases.items():
        old, new = pair({"releases": []}, {"releases": [release("v9", date)]})
        out = run(spark, old, new)
        assert (("alice", "tool") in out) == (label != "exact"), label


def test_backdated_release_that_leaves_latest_unchanged_is_not_reported(spark):
    old, new = pair({"releases": [release("v2", at(1))]},
                    {"releases": [release("v2", at(1)), release("v1b", at(3))]})
    assert run(spark, old, new) == {}


def test_latest_release_edited_or_deleted_without_new_id_is_not_reported(spark):
    old, new = pair({"releases": [release("v2", at(1), title="a"), release("v1", at(5))]},
                    {"releases": [release("v2", at(1), title="edited"), release("v1", at(5))]})
    assert run(spark, old, new) == {}
    old, new = pair({"releases": [release("v2", at(1)), release("v1", at(5))]},
                    {"releases": [release("v1", at(5))]})
    assert run(spark, old, new) == {}


def test_latest_edited_and_recent_backdated_id_added_reports_the_backdated_one(spark):
    old, new = pair({"releases": [release("v2", at(1), title="a")]},
                    {"releases": [release("v2", at(1), title="edited"), release("v1b", at(4))]})
    r = run(spark, old, new)[("alice", "tool")]
    assert r.kind == "release" and r.latest_release_id == "v1b"


def test_location_or_release_order_change_alone_is_not_reported(spark):
    rel = [release("v2", at(1)), release("v1", at(5))]
    old, new = pair({"location": "org", "releases": rel}, {"location": "moved", "releases": rel[::-1]})
    assert run(spark, old, new) == {}


def test_plugin_change_or_move_is_not_reported(spark):
    old = [fork(OLD, 0, 0, "alice", "tool")]
    new = [fork(NEW, 3, 1, "alice", "tool")]
    assert run(spark, old, new) == {}


def test_fork_back_after_a_gap_is_new_again(spark):
    headers = [header("a", at(20)), header("b", at(10)), header("c", at(1))]
    forks = [fork("a", 0, 0, "alice", "tool"), fork("b", 0, 0, "bob", "x"),
             fork("c", 0, 0, "alice", "tool"), fork("c", 0, 1, "bob", "x")]
    s, _, f = frames(spark, headers, [], forks)
    rows = D.diff_snapshots(s, f, NOW).collect()
    assert sorted((r.snapshot_id, r.author, r.kind) for r in rows) == [
        ("b", "bob", "new_fork"), ("c", "alice", "new_fork")]


def test_new_id_twice_with_first_copy_too_old_is_not_reported(spark):
    old, new = pair({"releases": [release("v1", at(90))]},
                    {"releases": [release("v2", at(40)), release("v2", at(1)), release("v1", at(90))]})
    assert run(spark, old, new) == {}


@pytest.mark.parametrize("versions", [("2", "1"), ("1", "2"), (None, "1")])
def test_other_model_version_gives_nothing(spark, versions):
    headers = [header(OLD, at(8), versions[0]), header(NEW, at(1), versions[1])]
    old, new = pair({"head": commit("h1", at(9))}, {"head": commit("h2", at(1))})
    assert run(spark, old, new, headers) == {}


def test_repeated_key_rejects_the_pair(spark):
    old = [fork(OLD, 0, 0, "alice", "tool", head=commit("h1", at(9)))]
    new = [fork(NEW, 0, 0, "alice", "tool", head=commit("h2", at(1))),
           fork(NEW, 1, 0, "alice", "tool", head=commit("h3", at(1)))]
    s, _, f = frames(spark, HEADERS, [], old + new)
    assert D.diff_snapshots(s, f, NOW).count() == 0
    rejected = D.rejected_pairs(s, f).collect()
    assert [(r.snapshot_id, r.sides_with_repeated_keys) for r in rejected] == [(NEW, ["new"])]


def test_null_key_parts_match_each_other(spark):
    old = [fork(OLD, 0, 0, None, "tool", location="x", head=commit("h1", at(9)))]
    new = [fork(NEW, 0, 0, None, "tool", location="x", head=commit("h2", at(1)))]
    out = run(spark, old, new)
    assert out[(None, "tool")].kind == "commit"


def test_identical_snapshots_report_nothing(spark):
    forks = [fork(OLD, 0, i, f"a{i}", "t", releases=[release("v", at(1))]) for i in range(5)]
    copies = [(c, NEW, *rest) for (c, _, *rest) in forks]
    assert run(spark, forks, copies) == {}


def test_plugins_join_by_position_of_the_new_snapshot(spark):
    from forkline.operators import digest as G
    s, p, f = frames(spark, HEADERS, [plugin(NEW, 3, "Moved")],
                     [fork(OLD, 0, 0, "a", "t", head=commit("h1", at(9))),
                      fork(NEW, 3, 0, "a", "t", head=commit("h2", at(1)))])
    rows = G.attach_plugin(D.reported_changes(s, f, NOW), p).collect()
    assert [(r.plugin_pos, r.plugin_name) for r in rows] == [(3, "Moved")]


def _repeated_key_frames(spark):
    old = [fork(OLD, 0, 0, "alice", "tool", head=commit("h1", at(9))), fork(OLD, 0, 1, "bob", "x")]
    new = [fork(NEW, 0, 0, "alice", "tool", head=commit("h2", at(1))),
           fork(NEW, 1, 0, "alice", "tool", head=commit("h3", at(1))),
           fork(NEW, 1, 1, "carol", "y")]
    return frames(spark, HEADERS, [], old + new)


def test_repeated_key_can_raise(spark):
    s, _, f = _repeated_key_frames(spark)
    with pytest.raises(ValueError, match="repeat"):
        D.diff_snapshots(s, f, NOW, on_duplicate="error")


def test_repeated_key_can_keep_the_first_fork_per_key(spark):
    s, _, f = _repeated_key_frames(spark)
    rows = D.diff_snapshots(s, f, NOW, on_duplicate="first").collect()
    assert sorted((r.plugin_pos, r.fork_pos, r.author, r.kind, r.commit_hash) for r in rows) == [
        (0, 0, "alice", "commit", "h2"), (1, 1, "carol", "new_fork", "h0")]


def test_unknown_duplicate_choice_is_refused(spark):
    s, _, f = _repeated_key_frames(spark)
    with pytest.raises(ValueError):
        D.diff_snapshots(s, f, NOW, on_duplicate="merge")
