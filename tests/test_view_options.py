"""Catalog view options: text filter operators, the column mask and user sorts."""

import pytest

from forkline.operators import views as V
from forkline.operators.views import Columns, Match

# Made-up catalog rows; the % and _ names check that patterns stay literal.
ROWS = [("c", "s", 0, "Zoom", "ann"), ("c", "s", 1, "zoomer", None), ("c", "s", 2, "100%_done", "Bo"),
        ("c", "s", 3, None, "bo"), ("c", "s", 4, "", "cy")]
SCHEMA = "catalog_id string, snapshot_id string, plugin_pos int, name string, fork_author string"


@pytest.fixture()
def view(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def positions(df):
    return sorted(r.plugin_pos for r in df.collect())


@pytest.mark.parametrize("spec, expected", [
    ("zoom", [0, 1]),
    ("ZOOM", [0, 1]),
    ("", [0, 1, 2, 3, 4]),
    ("%", [2]),
    ("_", [2]),
    ((Match.NOT_CONTAINS, "zoom"), [2, 3, 4]),
    ((Match.EQUALS, "zoom"), [0]),
    ((Match.NOT_EQUALS, "zoom"), [1, 2, 3, 4]),
    ((Match.STARTS_WITH, "zo"), [0, 1]),
    ((Match.ENDS_WITH, "DONE"), [2]),
    ((Match.IS_EMPTY, None), [3, 4]),
    ((Match.IS_NOT_EMPTY, None), [0, 1, 2]),
    ((Match.IS_NULL, None), [3]),
    ((Match.IS_NOT_NULL, None), [0, 1, 2, 4]),
    (("equals", ""), [3, 4]),
])
def test_filter_operators_on_one_column(view, spec, expected):
    assert positions(V.filter_view(view, {"name": spec})) == expected


def test_filters_on_several_columns_combine_with_and(view):
    assert positions(V.filter_view(view, {"name": "o", "fork_author": "b"})) == [2]


def test_column_mask_keeps_display_order_and_always_the_name(spark):
    view = spark.createDataFrame([], V.CATALOG_SCHEMA)
    assert V.select_columns(view, 0).columns == ["catalog_id", "plugin_pos", "name"]
    mask = Columns.DESCRIPTION | Columns.ORIGINAL_AUTHOR | Columns.COMMIT_DATE | Columns.COMMIT_MESSAGE
    assert V.select_columns(view, mask).columns == ["catalog_id", "plugin_pos", "name", "original_author",
                                                     "commit_message", "commit_date", "description"]
    assert V.select_columns(view, Columns.ALL).columns[3:] == [
        "original_author", "fork_author", "commit_message", "commit_date", "release_title", "release_date",
        "description"]
    assert V.select_columns(view, 255).columns == V.select_columns(view, Columns.ALL).columns


def test_user_sort_puts_nulls_first_ascending_and_last_descending(view):
    asc = V.sort_view(view, [("fork_author", "asc")]).collect()
    assert [r.plugin_pos for r in sorted(asc, key=lambda r: r.rank)] == [1, 0, 3, 2, 4]
    desc = V.sort_view(view, [("fork_author", "desc")]).collect()
    assert [r.plugin_pos for r in sorted(desc, key=lambda r: r.rank)] == [4, 2, 3, 0, 1]


def test_default_order_breaks_ties_by_name_then_position(view):
    rows = V.sort_view(view, []).collect()
    assert [r.plugin_pos for r in sorted(rows, key=lambda r: r.rank)] == [3, 4, 2, 0, 1]


def test_fork_list_sorts_on_several_columns_then_author_and_position(spark):
    # made-up fork detail rows of one catalog
    rows = [("c", 0, "bo", "x", "fix"), ("c", 1, "ann", "y", "fix"), ("c", 2, "Ann", "z", "add"),
            ("c", 3, "ann", "w", None)]
    detail = spark.createDataFrame(rows, "catalog_id string, fork_pos int, author string, name string, "
                                         "commit_message string")
    by_default = sorted(V.sort_forks(detail, []).collect(), key=lambda r: r.rank)
    assert [r.fork_pos for r in by_default] == [1, 3, 2, 0]
    by_message = sorted(V.sort_forks(detail, [("commit_message", "desc"), ("name", "asc")]).collect(),
                        key=lambda r: r.rank)
    assert [r.fork_pos for r in by_message] == [0, 1, 2, 3]
    by_name = sorted(V.sort_forks(detail, [("name", "desc")]).collect(), key=lambda r: r.rank)
    assert [r.fork_pos for r in by_name] == [2, 1, 0, 3]


def test_release_list_sorts_on_one_column_and_never_on_files(spark):
    rows = [("c", 0, 0, 0, "v2", "b"), ("c", 0, 0, 1, "v1", "a"), ("c", 0, 0, 2, "v3", None),
            ("c", 0, 1, 0, "v9", "z")]
    history = spark.createDataFrame(rows, "catalog_id string, plugin_pos int, fork_pos int, release_pos int, "
                                          "id string, title string")
    stored = sorted(V.sort_releases(history).collect(), key=lambda r: (r.fork_pos, r.rank))
    assert [(r.fork_pos, r.release_pos, r.rank) for r in stored] == [(0, 0, 0), (0, 1, 1), (0, 2, 2), (1, 0, 0)]
    by_title = sorted(V.sort_releases(history, ("title", "asc")).collect(), key=lambda r: (r.fork_pos, r.rank))
    assert [r.release_pos for r in by_title if r.fork_pos == 0] == [2, 1, 0]
    with pytest.raises(ValueError):
        V.sort_releases(history, ("files", "asc"))


def test_catalog_can_skip_the_endorsement_rule(spark):
    from builders import at, commit, fork, frames, header, plugin

    # made-up plugin whose endorsed author's fork is older than another fork
    s, p, f = frames(spark, [header("s", at(1))], [plugin("s", 0, "P", endorsed="old")],
                     [fork("s", 0, 0, "old", "t", head=commit("h1", at(30))),
                      fork("s", 0, 1, "new", "t", head=commit("h2", at(2)))])
    assert V.catalog_view(s, p, f).collect()[0].fork_author == "old"
    assert V.catalog_view(s, p, f, use_endorsed=False).collect()[0].fork_author == "new"


def test_release_cadence_median_gap_for_odd_and_even_counts(spark):
    import datetime as dt

    from builders import NOW, at, fork, frames, header, release

    # made-up release dates, listed out of date order on purpose
    odd = [release("a", at(10)), release("b", at(3)), release("c", at(9)), release("d", at(7))]  # gaps 1, 2, 4
    even = [release("x", at(10)), release("y", at(9)), release("z", at(7))]  # gaps 1, 2
    undated = [("u", "t", [], None, None)]
    s, _, f = frames(spark, [header("s", at(1))], [],
                     [fork("s", 0, 0, "p", "t", releases=odd), fork("s", 0, 1, "q", "t", releases=even),
                      fork("s", 0, 2, "r", "t", releases=undated), fork("s", 0, 3, "w", "t")])
    rows = {r.fork_pos: r for r in V.release_cadence(s, f, NOW).collect()}
    assert (rows[0].release_count, rows[0].median_gap_days, rows[0].days_since_latest) == (4, 2.0, 3.0)
    assert (rows[1].release_count, rows[1].median_gap_days) == (3, 1.5)
    assert rows[1].first_release_date.astimezone(dt.timezone.utc) == at(10)
    assert (rows[2].release_count, rows[2].median_gap_days, rows[2].latest_release_date) == (0, None, None)
    assert (rows[3].release_count, rows[3].days_since_latest) == (0, None)
