"""Digest cards and message packing: field slots per kind of change, card
order, footer and batch boundaries."""

import json

import pytest

from builders import NOW, at, commit, fork, frames, header, plugin, release
from forkline.operators import diff as D
from forkline.operators import digest as G

OLD, NEW = "s1", "s2"
HEADERS = [header(OLD, at(8)), header(NEW, at(1))]
SPACER = "​"


def ordered_cards(spark, plugins, forks, headers=HEADERS):
    s, p, f = frames(spark, headers, plugins, forks)
    reported = D.reported_changes(s, f, NOW)
    return G.change_digest(G.order_digest(G.attach_plugin(reported, p)))


def cards_by_author(spark, plugins, forks):
    return {r.card.author.name: r for r in ordered_cards(spark, plugins, forks).collect()}


def names(card):
    return [f.name for f in card.fields]


def test_card_slots_for_each_kind(spark):
    old_rel = [release("v1", at(60))]
    new_rel = [release("v2", at(2), title="`two`\nlines"), release("v1", at(60))]
    plugins = [plugin(NEW, 0, "P")]
    forks = [
        # made-up forks: one per kind of change
        fork(NEW, 0, 0, "newrel", "t", location="org", head=commit("h", at(3), message="first\r\nsecond"),
             releases=[release("r1", at(400))]),
        fork(NEW, 0, 1, "newbare", "t"),
        fork(OLD, 0, 2, "commit", "t", head=commit("h1", at(9))),
        fork(NEW, 0, 2, "commit", "t", head=commit("h2", at(1), message="`tick` msg")),
        fork(OLD, 0, 3, "rel", "t", releases=old_rel),
        fork(NEW, 0, 3, "rel", "t", location="elsewhere", releases=new_rel),
        fork(OLD, 0, 4, "both", "t", head=commit("h1", at(9)), releases=old_rel),
        fork(NEW, 0, 4, "both", "t", head=commit("h2", at(1)), releases=new_rel),
    ]
    cards = cards_by_author(spark, plugins, forks)
    fork_link, spacer, last_date, message, rel, tag = (
        "Fork", SPACER, "Last Commit Date", "Last Commit Message", "New Latest Release", "Release Tag")
    assert names(cards["Author: newrel"].card) == ["__New__ Fork", spacer, last_date, message, rel, spacer, tag]
    assert names(cards["Author: newbare"].card) == ["__New__ Fork", spacer, last_date, message]
    assert names(cards["Author: commit"].card) == [fork_link, spacer, last_date, message]
    assert names(cards["Author: rel"].card) == [fork_link, spacer, "Last Release Date", rel, spacer, tag]
    assert names(cards["Author: both"].card) == [fork_link, spacer, last_date, message, rel, spacer, tag]

    new = cards["Author: newrel"].card
    assert new.author.url == "https://github.com/org"
    values = {f.name: f for f in new.fields}
    assert values["__New__ Fork"].value == "[org/t](<https://github.com/org/t>)"
    assert values[last_date].value == f"<t:{int(at(3).timestamp())}>"
    assert values[message].value == "```\nfirst\n```" and values[message].inline is False
    assert all(f.inline for f in new.fields if f.name != message)
    # A new fork's release link uses its location; a changed fork's uses its author.
    assert values[tag].value == "[r1](<https://github.com/org/t/releases/r1>)"
    changed = {f.name: f for f in cards["Author: rel"].card.fields}
    assert changed[tag].value == "[v2](<https://github.com/rel/t/releases/v2>)"
    assert changed[rel].value == "```\ntwo\nlines\n```"
    assert changed["Last Release Date"].value == f"<t:{int(at(2).timestamp())}>"
    commit_fields = {f.name: f for f in cards["Author: commit"].card.fields}
    assert commit_fields[message].value == "```\ntick msg\n```"


def test_null_commit_message_and_release_title_render_as_empty_text(spark):
    forks = [fork(OLD, 0, 0, "a", "t", head=commit("h1", at(9))),
             fork(NEW, 0, 0, "a", "t", head=commit("h2", at(1), message=None),
                  releases=[(("v9", None, [], None, at(1)))])]
    card = ordered_cards(spark, [plugin(NEW, 0, "P")], forks).collect()[0].card
    values = {f.name: f.value for f in card.fields}
    assert values["Last Commit Message"] == "```\n\n```"
    assert values["New Latest Release"] == "```\n\n```"


def test_cards_order_by_plugin_then_new_first_then_author_and_name(spark):
    plugins = [plugin(NEW, 0, "beta"), plugin(NEW, 1, "Alpha"), plugin(NEW, 2, "alpha")]
    changed = [fork(OLD, 9, 0, "zed", "t", head=commit("h1", at(9))),
               fork(NEW, 1, 0, "zed", "t", head=commit("h2", at(1)))]
    forks = changed + [fork(NEW, 1, 1, "Bob", "b"), fork(NEW, 1, 2, "amy", "z"), fork(NEW, 1, 3, "amy", "a"),
                       fork(NEW, 0, 0, "al", "x"), fork(NEW, 2, 0, "cy", "y")]
    rows = sorted(ordered_cards(spark, plugins, forks).collect(), key=lambda r: r.rank)
    assert [r.rank for r in rows] == list(range(len(rows)))
    assert [(r.plugin_name, r.card.author.name[len("Author: "):], r.kind) for r in rows] == [
        ("alpha", "cy", "new_fork"),
        ("Alpha", "amy", "new_fork"), ("Alpha", "amy", "new_fork"), ("Alpha", "Bob", "new_fork"),
        ("Alpha", "zed", "commit"),
        ("beta", "al", "new_fork"),
    ]
    amy = [r for r in rows if r.card.author.name == "Author: amy"]
    assert [r.fork_pos for r in amy] == [3, 2]


@pytest.mark.parametrize("n_cards, n_messages", [(1, 1), (9, 1), (10, 2), (19, 2), (20, 3), (35, 4)])
def test_messages_hold_ten_embeds_with_the_footer_last(spark, n_cards, n_messages):
    forks = [fork(NEW, 0, i, f"a{i:03d}", "t") for i in range(n_cards)]
    cards = ordered_cards(spark, [plugin(NEW, 0, "P")], forks)
    rows = sorted(G.digest_messages(cards, header="HEAD", footer="FOOT").collect(), key=lambda r: r.batch_no)
    assert [r.batch_no for r in rows] == list(range(n_messages))
    payloads = [json.loads(r.payload) for r in rows]
    assert [p["content"] for p in payloads] == ["HEAD"] + [""] * (n_messages - 1)
    assert all(1 <= len(p["embeds"]) <= 10 for p in payloads)
    embeds = [e for p in payloads for e in p["embeds"]]
    assert len(embeds) == n_cards + 1
    assert embeds[-1] == {"title": "FOOT", "color": 1127128}
    assert [e["author"]["name"] for e in embeds[:-1]] == [f"Author: a{i:03d}" for i in range(n_cards)]
    assert all(set(e) == {"author", "fields"} for e in embeds[:-1])


def test_digest_without_changes_has_no_messages(spark):
    forks = [fork(OLD, 0, 0, "a", "t"), fork(NEW, 0, 0, "a", "t")]
    cards = ordered_cards(spark, [plugin(NEW, 0, "P")], forks)
    assert G.digest_messages(cards).count() == 0


def test_each_digest_is_numbered_and_packed_on_its_own(spark):
    headers = HEADERS + [header("t1", at(8), catalog_id="other"), header("t2", at(1), catalog_id="other")]
    forks = ([fork(NEW, 0, i, f"a{i}", "t") for i in range(12)]
             + [fork("t2", 0, i, f"b{i}", "t", catalog_id="other") for i in range(3)])
    plugins = [plugin(NEW, 0, "P"), plugin("t2", 0, "Q", catalog_id="other")]
    cards = ordered_cards(spark, plugins, forks, headers)
    rows = G.digest_messages(cards).collect()
    per = {}
    for r in rows:
        per.setdefault(r.snapshot_id, []).append(r.batch_no)
    assert {k: sorted(v) for k, v in per.items()} == {NEW: [0, 1], "t2": [0]}
