"""Benchmark passages in documents against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from riskframe.llm.decontamination import contamination

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        own = plain_words(passage)
        size = min(len(own), 10)
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit |= set(range(at, at + size))
                    found.add("" if item is None else str(item))
    ids = ",".join(sorted(found))
    return len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("pass_prints", [1_000_000, 7])
def test_equals_a_plain_search(spark, pass_prints):
    # Made-up words; few enough that short runs recur and repeat.
    rng = random.Random(5)
    some = lambda n, k=3: " ".join(rng.choices(["a", "b", "Écu", "x1", "Z"][:k], k=n))
    items = [(k, some(rng.randint(10, 30), 5)) for k in range(12)] + [(20, "Écu x1 Z"), (21, "a! a? a. A a a a a a a a a"), (22, None), (23, " .. "), (None, "b-b-b-x1"), (3, "Z Z Écu")]
    items += [(100 + k, items[0][1]) for k in range(3)]
    texts = [some(rng.randint(0, 60), rng.choice([2, 3, 5])) for _ in range(40)]
    texts += [f"{some(5)}; {items[k][1][3:]}\n{some(4)} {items[k + 1][1]}" for k in range(8)] + [None, "", "...", items[0][1], items[0][1], "a " * 3000]
    docs = spark.createDataFrame([(k % 50, t, "clash", 0) for k, t in enumerate(texts)], "doc_id long, text string, passage string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(tuple(r) for r in contamination(docs, bench, pass_prints=pass_prints).collect())
    assert found == sorted((k % 50, *plain_search(t, items)) for k, t in enumerate(texts))


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["contaminated"]) for r in contamination(docs, bench).collect()] == [(3, False)]
    assert contamination(docs.limit(0), bench).isEmpty()
