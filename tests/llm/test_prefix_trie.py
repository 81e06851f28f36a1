"""The prefix trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random

from confab.llm import prefix_trie as tries
from confab.llm.prefix_trie import prefix_trie


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        rows.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[: len(n)] == n and len(m) > len(n) for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def _table(spark, conversations):
    rows = [(i, k, role, text, "extra") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"), ids


def test_trie_matches_plain_prefixes(spark, monkeypatch):
    monkeypatch.setattr(tries, "_GROUP_IDS", 7)
    chance = random.Random(2)
    conversations = {i: [("user", chance.choice("aé")) for _ in range(chance.randrange(7))] for i in range(120)}
    conversations |= {200: [("user", "a")] * 60, 201: [("user", "a")] * 40 + [("bot", "")], 5000: []}
    found = prefix_trie(*_table(spark, conversations)).collect()
    assert {tuple(r)[:8] for r in found} == _plain(conversations) and len(found) == len(_plain(conversations))
    assert sorted(x for r in found for x in (r.enter, r.leave)) == list(range(2 * len(found)))
    for r in found:
        assert r.n_leaves == sum(s.n_children == 0 for s in found if r.enter <= s.enter <= r.leave)


def test_order_of_turns_with_nulls_and_repeats(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (2, 0, "user", ""), (2, None, "", "first"), (3, 5, "b", "y"), (3, 5, "b", "x"), (3, 5, "b", "x")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    expected = _plain({1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("b", "x"), ("b", "x"), ("b", "y")]})
    assert {tuple(r)[:8] for r in found} == expected


def test_no_conversations_and_only_empty_ones(spark):
    turns, ids = _table(spark, {3: [], 4: []})
    assert {tuple(r)[:8] for r in prefix_trie(turns, ids).collect()} == _plain({3: [], 4: []})
    assert prefix_trie(turns).collect() == []
