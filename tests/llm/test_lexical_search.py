"""Ranked search against a score of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from riskframe.llm.lexical_search import ranked_documents, terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranks(texts: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    counts = [(i, Counter(plain_terms(t))) for i, t in texts]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m, score = 10 + 90 * c.total() * n_docs // n_terms, 0
            for t in set(plain_terms(text)):
                df = sum(t in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            scores.append((-score, i is None, i or 0))
        found += [(item, k + 1, None if none else i, -score) for k, (score, none, i) in enumerate(sorted(scores)[:top]) if score < 0]
    return found


@pytest.mark.parametrize("pass_terms", [500_000, 9])
def test_equals_scoring_every_document(spark, pass_terms):
    # Made-up words, a few of them in most texts.
    rng = random.Random(4)
    words = ["the", "The", "of", "Écu", "écu", "x1", "naïve", *(f"w{k}" for k in range(40))]
    some = lambda n: ", ".join(rng.choices(words, [20] * 4 + [1] * 43, k=n))
    texts = [(k, some(rng.randint(1, 80))) for k in range(150)] + [(200 + k, "w1 w2 the") for k in range(30)]
    texts += [(None, "w1 w2 the"), (7, "w3"), (300, None), (301, ""), (302, "?!"), (303, "of " * 5000)]
    items = [(k, some(12)) for k in range(8)] + [(20, "w1 w2"), (20, "w3"), (21, None), (22, "unseen"), (23, "THE the")]
    docs = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id long, text string, score string").repartition(5)
    found = ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), pass_terms=pass_terms)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_ranks(texts, items), key=str)


def test_terms_are_those_of_the_whole_text():
    text = "A-b\x00C\x1fd É x\u0085Y 9_9 " * 3
    for piece in (1, 5, 1000):
        assert [t.decode() for t in terms(text.encode(), piece)] == plain_terms(text)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).isEmpty() and ranked_documents(docs, items.limit(0)).isEmpty()
