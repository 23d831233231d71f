"""Targets, schedule and outcome of source mixing against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from riskframe.llm import mixing


def plain_targets(sizes: dict, share: float = 1.5, repeats: int = 2) -> dict:
    """Shares by weight; what full sources leave over is divided anew until none is above its limit."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (5, 2, 1) * len(sizes)))
    left, targets, open_sources = share * sum(sizes.values()), {}, set(sizes)
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > repeats * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_sources}
        targets |= {s: repeats * sizes[s] for s in full}
        left, open_sources = left - sum(repeats * sizes[s] for s in full), open_sources - full
    return targets


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(2)
    for _ in range(6):
        sizes = {s: rng.choice([3, 50, 700, 9000, 20_000]) for s in rng.sample(["a", "b", "c", "d", "e", "f", None], rng.randint(1, 7))}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def test_every_stretch_holds_the_sources_near_their_shares(spark):
    shares = {"=a": 0.5, "=b": 0.3, "=c": 0.13, "=d": 0.07}
    targets = spark.createDataFrame([(s, 1000 * x) for s, x in shares.items()], "source_key string, target double")
    slots = [r["source_key"] for r in mixing.scheduled_slots(targets, 20_000).orderBy("slot").collect()]
    assert len(slots) == 20_000
    for start in range(0, 20_000, 250):
        seen = Counter(slots[start:start + 250])
        assert all(abs(seen[s] - 250 * x) <= 4 for s, x in shares.items())
    seen = Counter()
    for n, source in enumerate(slots, 1):
        seen[source] += 1
        assert all(seen[s] >= n * x - mixing.shortfall(n) for s, x in shares.items())


def test_slots_decide_what_is_taken(spark, monkeypatch):
    # Made-up documents of two sources.
    docs = spark.createDataFrame([(k, "w " * (40 + k % 30), "ab"[k % 3 == 0]) for k in range(2000)], "doc_id long, text string, source string")
    taken = lambda: {r["source_size"]: (r["taken"], r["target"]) for r in mixing.taken_words(docs, block_words=100).groupBy("source_size").agg(
        {"taken": "sum", "target": "max"}).toDF("source_size", "taken", "target").collect()}
    assert all(abs(words - target) <= 1 for words, target in taken().values())
    whole = mixing.scheduled_slots
    monkeypatch.setattr(mixing, "scheduled_slots", lambda targets, slots: whole(targets, slots).filter("slot % 2 = 0"))
    assert all(0.4 < words / target < 0.6 for words, target in taken().values())


def test_mixed_documents_come_in_slot_order_across_partitions(spark):
    # Made-up documents of three sources; every tenth of the mix must hold them near their shares.
    docs = spark.createDataFrame([(k, "w " * (40 + k % 30), "abc"[k % 3]) for k in range(3000)], "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(docs, block_words=100)
    words = [(r["source"], len(r["text"].split())) for r in mixed.collect()]
    total, at, stretches = sum(n for _, n in words), 0, [Counter() for _ in range(10)]
    for source, n in words:
        stretches[at * 10 // total][source] += n
        at += n
    whole = sum(stretches, Counter())
    assert mixed.rdd.getNumPartitions() > 1 and mixed.columns == docs.columns
    assert all(abs(stretch[s] / stretch.total() - whole[s] / total) < 0.02 for stretch in stretches for s in whole)
