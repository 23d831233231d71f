"""Toxicity by a weighted lexicon, matched with Aho-Corasick on folded text.

Folding lowers the case and undoes look-alike letters, digits in place of
letters and invisible characters. The lexicon holds whole words and word
beginnings that labelled toxic documents use far more often than clean ones,
weighted by log odds. Words that contain an entry but belong to clean text are
exceptions and score nothing, as are phrases that the caller names. The
matched weights and their share of the text's length enter a logistic curve. It
is fitted on texts scored by lexicons that other texts chose, as new texts are.

Null and empty texts have no matches and the lowest score. Without labelled
toxic and clean rows the lexicon is empty and every score is 0.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import documents, labelled_fold, stage
from riskframe.session import read_table

# Characters that stand in for Latin letters: digits and signs, Cyrillic, Greek; and invisible characters.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "­": None, "​": None, "‌": None, "‍": None, "⁠": None, "﻿": None,
}
FOLDED = str.maketrans(LOOKALIKES)
PARTS = re.compile(r"[^\W_]+")

SHORTEST, LONGEST = 3, 10
MAX_LABELLED = 20_000
MIN_SUPPORT = 3
MIN_WEIGHT = 2.0
CAUTION = 1.64
#: Parts of the labelled texts; each is scored for the curve by a lexicon of the others.
PARTS_OF_CURVE = 5
FOLDS = 3
HELD_OUT = 1
THRESHOLD = 0.7


def folded_words(text: str | None) -> list[str]:
    return PARTS.findall(unicodedata.normalize("NFKC", text or "").lower().translate(FOLDED))


def terms(words: Iterable[str]) -> set[str]:
    """Whole words, with a space on both sides, and beginnings of longer words, with a space before."""
    found = set()
    for word in set(words):
        found.add(f" {word} ")
        found.update(" " + word[:k] for k in range(SHORTEST, min(len(word) - 1, LONGEST) + 1))
    return found


def term_counts(labelled: DataFrame, parts: int) -> DataFrame:
    """Toxic and clean documents per term in each part, ``toxic_0`` and so on, from rows (text, toxic, part)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic, part in zip(*batch.columns):
                column = 2 * part.as_py() + toxic.as_py()
                counts.update((term, column) for term in terms(folded_words(text.as_py())))
            found, columns = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array(columns, pa.int32()), pa.array(counts.values(), pa.int64())], ["term", "at", "n"])

    counted = labelled.select("text", "toxic", "part").mapInArrow(run, "term string, at int, n long")
    return counted.groupBy("term").agg(*[
        F.coalesce(F.sum(F.when(F.col("at") == 2 * part + toxic, F.col("n"))), F.lit(0)).alias(f"{kind}_{part}")
        for part in range(parts) for toxic, kind in enumerate(("clean", "toxic"))])


def learn_lexicons(labelled: DataFrame, parts: int) -> list[dict[str, float]]:
    """The lexicon of rows (text, toxic, part), and behind it one for each part, learned from all the others."""
    sizes = {r["part"]: (r["toxic"], r["clean"]) for r in labelled.groupBy("part").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).collect()}
    counts = stage(term_counts(labelled, parts), "term-counts")
    lexicons = []
    for left_out in (None, *range(parts if parts > 1 else 0)):
        used = [part for part in range(parts) if part != left_out]
        toxic, clean = (sum(sizes.get(part, (0, 0))[k] for part in used) for k in (0, 1))
        summed = counts.select("term", *[reduce(add, [F.col(f"{kind}_{part}") for part in used]).alias(kind) for kind in ("toxic", "clean")])
        lexicons.append(lexicon_from(summed, toxic, clean))
    return lexicons


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Term weights from rows (text, toxic); exceptions have weight 0."""
    return learn_lexicons(labelled.withColumn("part", F.lit(0)), 1)[0]


def lexicon_from(counts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Term weights from the ``toxic`` and ``clean`` documents per term and their totals.

    A weight is the log odds less ``CAUTION`` standard errors, so rare terms
    count for little.
    A beginning gives way to a longer one that as many toxic documents hold,
    and a longer one is kept beside a shorter one only if it is clearly more
    telling. The lexicon is as large as the bounded number of labelled texts
    makes it.
    """
    if not toxic or not clean:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    weight = odds - CAUTION * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    rows = counts.filter(F.col("toxic") >= MIN_SUPPORT).withColumn("weight", weight).filter(F.col("weight") >= MIN_WEIGHT).collect()
    found = {r["term"]: (r["toxic"], r["weight"]) for r in rows}
    longer = Counter()
    for term, (n, _) in found.items():
        shorter = term[:-2] if term[-1] == " " else term[:-1]
        longer[shorter] = max(longer[shorter], n)
    lexicon: dict[str, float] = {}
    for term in sorted(found, key=len):
        n, w = found[term]
        shorter = max((lexicon.get(term[:k], 0.0) for k in range(SHORTEST + 1, len(term))), default=0.0)
        if longer[term] < 0.98 * n and w > shorter + (1.0 if shorter else 0.0):
            lexicon[term] = w
    if not lexicon:
        return {}
    begins = F.lit(False)
    for length in range(SHORTEST + 1, LONGEST + 2):
        same = [t for t in lexicon if len(t) == length and t[-1] != " "]
        if same:
            begins = begins | F.substring("term", 1, length).isin(same)
    exceptions = counts.filter(begins & F.col("term").endswith(" ") & (F.col("clean") >= MIN_SUPPORT)).filter(odds <= 1)
    return lexicon | {r["term"]: 0.0 for r in exceptions.select("term").collect()}


def automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    built = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        built.add_word(term, (len(term), weight))
    built.make_automaton()
    return built


def matched_weight(words: list[str], matcher: ahocorasick.Automaton) -> tuple[float, int]:
    """Sum over matched words of their best weight, and the number of such words; an exception silences what it covers."""
    best: dict[int, float] = {}
    silent: list[tuple[int, int]] = []
    text = " " + " ".join(words) + " "
    for end, (length, weight) in matcher.iter(text):
        start = end - length + 1
        if weight and (text[end] == " " or text[end + 1] != " "):
            best[start] = max(best.get(start, 0.0), weight)
        elif not weight:
            silent.append((start, end))
    for start, end in silent:
        for place in [p for p in best if start <= p < end]:
            del best[place]
    return sum(best.values()), len(best)


def matches(docs: DataFrame, id_col: str, text_col: str, lexicons: list[dict[str, float]], part: Column | None = None) -> DataFrame:
    """Per row: id, ``weight`` and number of matched words ``hits``, and ``words``; ``part`` says which of the lexicons a row takes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [automaton(lexicon) if lexicon else None for lexicon in lexicons]
        for batch in batches:
            rows = []
            for text, k in zip(batch.column(1), batch.column(2)):
                words, matcher = folded_words(text.as_py()), matchers[k.as_py()]
                rows.append((*(matched_weight(words, matcher) if matcher else (0.0, 0)), len(words)))
            weight, hits, words = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(weight, pa.float64()), pa.array(hits, pa.int64()), pa.array(words, pa.int64())],
                [id_col, "weight", "hits", "words"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col], docs[text_col], (F.lit(0) if part is None else part).alias("_part"))
    return rows.mapInArrow(run, f"{id_col} {kind}, weight double, hits long, words long")


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Coefficients by Newton's method; the last one is the intercept."""
    x = np.c_[features, np.ones(len(features))]
    beta = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * features.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    exceptions: Iterable[str] = (), folds: int = FOLDS, held_out: int = HELD_OUT,
                    threshold: float = THRESHOLD, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Per document: id, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has the id and ``toxic``; rows of the held-out fold are not
    learned from. Of the others about ``max_labelled`` are drawn by a hash of
    the id. ``exceptions`` are phrases never held against a text.
    """
    out = labelled_fold(F.col(id_col), folds, held_out)
    known = labels.filter(F.col("toxic").isNotNull() & F.col(id_col).isNotNull() & ~out).select(
        id_col, F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(known.count(), 1))
    known = stage(known.filter(F.pmod(F.xxhash64(F.lit(7), id_col), F.lit(1_000_000)) < share * 1_000_000), "toxicity-labels")
    part = F.pmod(F.xxhash64(F.lit(13), id_col), F.lit(PARTS_OF_CURVE)).cast("int")
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(known), id_col).withColumn("part", part)
    silent = {f" {' '.join(folded_words(phrase))} ": 0.0 for phrase in exceptions}
    lexicon, *others = [found | silent for found in learn_lexicons(texts, PARTS_OF_CURVE)]
    total, density = F.log1p("weight"), F.col("weight") / F.log(F.col("words") + math.e)
    measures = [total.alias("total"), density.alias("density")]
    fitted = matches(texts, id_col, "text", others, F.col("part")).join(F.broadcast(known), id_col).select(*measures, "toxic").collect()
    rows = matches(docs, id_col, text_col, [lexicon]).select(id_col, out.alias("held_out"), *measures)
    if not lexicon or len({r["toxic"] for r in fitted}) < 2:
        score = F.lit(0.0)
    else:
        data = np.array(fitted, float)
        a, b, c = map(float, logistic(data[:, :2], data[:, 2]))
        score = 1 / (1 + F.exp(-(a * F.col("total") + b * F.col("density") + c)))
    return rows.select(id_col, "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
