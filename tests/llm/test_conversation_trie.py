"""The conversation trie against one built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm.conversation_trie import conversation_trie, conversations


def plain_trie(convs: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        found = [below(child) for child in children[node]]
        return sum(f[0] for f in found) or 1, own + sum(f[1] for f in found)

    rows = []
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(c for c in ids if len(convs[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("limit", [10_000, 40, 1])
def test_equals_a_plain_trie(spark, limit):
    # Made-up chats: shared openings, copies, chats that continue others, one long chat, null and empty cells, and turn numbers with gaps.
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", "bot"]), rng.choice(["hi", "no", "", "é" * 3]))
    opening = [("system", "be kind")] * 3
    convs = {c: rng.choice([[], opening]) + [turn() for _ in range(rng.randint(0, 5))] for c in range(-3, 140)}
    convs |= {c: opening + [("user", "same")] for c in range(2000, 2040)} | {3000: [("user", "more")] * 400, 3001: [("user", "more")] * 399, 3002: [("a", "bc")], 3003: [("ab", "c")]}
    convs |= {5000: [("", ""), ("user", ""), ("", "x")]}
    rows = [(c, None if k == 0 else 3 * k, role or None, text or None, "clash") for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "no id", "clash")], "conv_id long, turn long, role string, text string, depth string")
    found = conversations(table)
    turnless = [c for c, turns in convs.items() if not turns]
    found = found.union(spark.createDataFrame([(c,) for c in turnless], "conv_id long").withColumn("turns", F.array().cast(found.schema["turns"].dataType)))
    order = lambda r: (r[1], r[0])
    assert sorted(map(tuple, conversation_trie(found, limit).collect()), key=order) == sorted(plain_trie(convs), key=order)


def test_empty_table(spark):
    assert conversation_trie(conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).isEmpty()
