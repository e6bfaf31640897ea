"""Random snapshot pairs: the diff against a plain-Python statement of the
comparison rules, and invariants of the diff and the catalog view."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import NOW, at, frames, header, plugin
from forkline.operators import diff as D
from forkline.operators import views as V

OLD, NEW = "s1", "s2"
MAX_AGE = dt.timedelta(days=30)

# Small alphabets so that keys, commits and release ids collide often.
authors = st.sampled_from(["ann", "bo", None])
names = st.sampled_from(["t", "u"])
days = st.sampled_from([-2.0, 0.5, 3.0, 29.999, 30.0, 45.0])
commits = st.tuples(st.sampled_from(["m", "n"]), st.sampled_from(["h1", "h2"]), st.sampled_from(["x", None]),
                    st.builds(at, days))
releases = st.lists(st.tuples(st.sampled_from(["v1", "v2", "v3"]), st.sampled_from(["a", None]),
                              st.just([]), st.just(None), st.builds(at, days)), max_size=3)
fork_values = st.tuples(authors, names, st.sampled_from(["loc", None]), commits, releases)


def latest(rels):
    best = None
    for r in rels:
        if best is None or r[4] > best[4]:
            best = r
    return best


def diff_by_hand(old, new):
    """The comparison rules applied to two fork lists of (author, name,
    location, commit, releases), in list order."""
    keys_old = [(f[0], f[1]) for f in old]
    keys_new = [(f[0], f[1]) for f in new]
    if len(set(keys_old)) < len(keys_old) or len(set(keys_new)) < len(keys_new):
        return set()
    by_key = {(f[0], f[1]): f for f in old}
    out = set()
    for pos, (author, name, _, head, rels) in enumerate(new):
        o = by_key.get((author, name))
        if o is None:
            lr = latest(rels)
            out.add((pos, "new_fork", head[1], lr[0] if lr else None, ()))
            continue
        commit_changed = head != o[3]
        new_latest, old_latest = latest(rels), latest(o[4])
        latest_changed = new_latest is None or new_latest != old_latest
        old_ids = {r[0] for r in o[4]}
        added, seen = [], set()
        for r in rels:
            if r[0] not in old_ids and r[0] not in seen:
                seen.add(r[0])
                added.append(r)
        recent = [r for r in added if NOW - r[4] < MAX_AGE]
        release_reported = latest_changed and bool(recent)
        if commit_changed and release_reported:
            kind = "commit_and_release"
        elif commit_changed:
            kind = "commit"
        elif release_reported:
            kind = "release"
        else:
            continue
        card = latest(recent) if release_reported else None
        out.add((pos, kind, head[1] if kind != "release" else None, card[0] if card else None,
                 tuple(r[0] for r in recent) if release_reported else ()))
    return out


def fork_rows(snapshot_id, values):
    return [("cat", snapshot_id, 0, i, a, loc, n, c, list(r)) for i, (a, n, loc, c, r) in enumerate(values)]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=st.lists(fork_values, max_size=4), new=st.lists(fork_values, max_size=4))
def test_diff_matches_the_rules_stated_in_python(spark, old, new):
    s, _, f = frames(spark, [header(OLD, at(8)), header(NEW, at(1))], [],
                     fork_rows(OLD, old) + fork_rows(NEW, new))
    got = {(r.fork_pos, r.kind, r.commit_hash, r.latest_release_id, tuple(r.recent_release_ids))
           for r in D.diff_snapshots(s, f, NOW).collect()}
    assert got == diff_by_hand(old, new)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(fork_values, max_size=5, unique_by=lambda v: (v[0], v[1])))
def test_a_snapshot_compared_with_a_copy_of_itself_reports_nothing(spark, values):
    s, _, f = frames(spark, [header(OLD, at(8)), header(NEW, at(1))], [],
                     fork_rows(OLD, values) + fork_rows(NEW, values))
    assert D.diff_snapshots(s, f, NOW).count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(fork_values, min_size=1, max_size=6), parts=st.integers(1, 5),
       endorsed=st.sampled_from(["ann", "bo", None]))
def test_catalog_view_ignores_input_partitioning(spark, values, parts, endorsed):
    s, p, f = frames(spark, [header(NEW, at(1))], [plugin(NEW, 0, "P", endorsed=endorsed)],
                     fork_rows(NEW, values))
    one = V.catalog_view(s.coalesce(1), p.coalesce(1), f.coalesce(1)).collect()
    many = V.catalog_view(s.repartition(parts), p.repartition(parts), f.repartition(parts, "fork_pos")).collect()
    assert one == many
    row = one[0]
    authors_in_order = [v[0] for v in values]
    # The endorsement rule compares null-safely: no endorsed author picks a fork without an author.
    if endorsed in authors_in_order:
        assert row.fork_pos == authors_in_order.index(endorsed)
    else:
        dates = [v[3][3] for v in values]
        assert row.fork_pos == dates.index(max(dates))
