"""The trie of conversation openings against plain Python, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martsmith.llm import prefix_trie

SCHEMA = "conv_id long, depth long, role string, text string, node string"


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += node not in children
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, m in members.items()
    )


def rows_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(conv, 0, None, None, "clash") for conv in conversations] + [
        (conv, depth, role, text, "clash") for conv, turns in conversations.items() for depth, (role, text) in enumerate(turns, 1)
    ]


def found(spark, rows: list[tuple]) -> list[tuple]:
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted(tuple(-1 if v is None else v for v in row) for row in got)


def test_random_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 4)
    monkeypatch.setattr(prefix_trie, "BLOCK_IDS", 8)
    rng = random.Random(5)
    conversations = {0: [], -7: [("user", "")], 5000000000: [("user", "é"), ("user", "é")]}
    for conv in range(1, 80):
        base = list(rng.choice(list(conversations.values())))
        conversations[conv] = base[: rng.randint(0, 9)] + [(rng.choice("ab"), rng.choice(["", "x", "yy"])) for _ in range(rng.randint(0, 5))]
    assert found(spark, rows_of(conversations)) == trie(conversations)


def test_each_conversation_goes_one_turn_further(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 8)
    turns = [("user", "t" * (i % 3)) for i in range(60)]
    conversations = {100 - i: turns[:i] for i in range(0, 60)}
    conversations |= {200 + i: [*turns[: 2 * i], ("user", "other")] for i in range(20)}
    assert found(spark, rows_of(conversations)) == trie(conversations)


@pytest.mark.parametrize("conversations", [{}, {3: []}, {3: [("user", "a")]}])
def test_smallest_tries(spark, conversations):
    assert found(spark, rows_of(conversations)) == trie(conversations)


def test_missing_values_count_as_empty_and_nameless_conversations_are_left_out(spark):
    rows = [(1, 1, None, None, None), (2, 1, "", "", None), (None, 1, "user", "x", None)]
    assert [(r[0], r[1], r[3]) for r in found(spark, rows)] == [(1, 0, 2), (1, 1, 2)]


def test_rebuilt_by_any_partitioning(spark):
    conversations = {i: [("user", str(i % 3)), ("user", str(i % 5))] for i in range(30)}
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(7, F.rand(1))
    assert sorted(r.conv_id for r in prefix_trie.prefix_trie(turns).collect()) == [row[0] for row in trie(conversations)]
