"""The burst trie against a plain dictionary of openings, with containers that burst at several depths."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from trade_context.llm import prefix_trie as trie

TURNS = "conv_id bigint, turns array<struct<role: string, text: string>>"


def plainly(conversations: list[tuple]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        if conv_id is None:
            continue
        path = tuple((r or "", t or "") for r, t in turns or ())
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path in members:
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
    found = Counter()
    for p, m in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()
        parent = min(members[p[:-1]]) if p else None
        found[min(m), len(p), parent, len(m), children[p], leaves[p], saved[p], digest] += 1
    return found


def conversations() -> list[tuple]:
    """Made-up turns of a few letters, so that many conversations open alike; odd rows at the end."""
    draw = random.Random(3)
    found = []
    for k in range(600):
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["", "é", "yes", "no way"])) for _ in range(draw.randrange(6))]
        found.append((draw.randrange(-50, 5000), turns))
    copies = [(9000 + k, [("user", "same"), ("assistant", "again")] * 20) for k in range(80)]
    odd = [(7, None), (8, []), (7, [(None, None)]), (7, [("", "")]), (None, [("user", "lost")]), (6, [("us", "eryes"), ("user", "y")])]
    return [*found, *copies, *odd, found[0]]


@pytest.mark.parametrize("container", [3, 50, 1000])
def test_nodes_match_a_plain_dictionary(spark, monkeypatch, container):
    monkeypatch.setattr(trie, "CONTAINER", container)
    rows = conversations()
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5)).collect()
    assert Counter(tuple(r) for r in found) == plainly(rows)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "system", None), (1, 1, "user", "b"), (1, 1, None, "a"), (2, 5, "user", "x")]
    found = trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {
        1: [("system", ""), ("", "a"), ("user", "b"), ("user", "c")],
        2: [("user", "x")],
    }


def test_no_conversations_have_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
