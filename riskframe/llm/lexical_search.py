"""Ranks documents for a set of query texts by their shared terms, from one pass over the documents.

The queries are few and the documents many, so the index is built over the
queries: it maps each of their terms to the queries that hold it, and goes to
every task. Each document's term counts stream through it, and a bounded heap
per query keeps the best documents of the task. The heaps are merged last.

A term is a run of digits, letters a to z in either case, and characters
beyond ASCII. A term's weight falls with the number of documents that hold it,
and repeats within a document count less and less, the more so the longer the
document is (BM25 in whole numbers, so that every run gives equal scores).

Null and empty texts hold no terms. Repeated documents are ranked one by one.
Equal scores are ranked by ascending id, rows without an id last. A query that
shares no term with any document gets no rows, nor do empty tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heappushpop
from math import floor, inf, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import documents, lower_words, stage
from riskframe.session import read_table

TOP = 10
#: Terms of queries that are indexed at once; more queries are searched in several passes.
PASS_TERMS = 500_000
#: Texts are split into words piece by piece, each about this many bytes.
PIECE = 1 << 20
#: Scores that are held at once, documents times queries.
SCORED_AT_ONCE = 1 << 19
MERGE_GROUPS = 64
COUNTS = pa.schema({"id": pa.int64(), "n": pa.int64(), "terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())})

#: Each byte as it counts in a term: A to Z in lower case, and space for what ends a term.
TERM_BYTES = bytes(ord(c.lower()) if c.isalnum() else 32 for c in map(chr, range(128))) + bytes(range(128, 256))


def terms(text: bytes | None, piece: int = PIECE) -> Iterator[bytes]:
    """The terms of a UTF-8 text in order, found in pieces of about ``piece`` bytes."""
    text = (text or b"").translate(TERM_BYTES)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + piece)
        end = len(text) if end < 0 else end
        yield from text[at:end].split()
        at = end


class QueryIndex:
    """Inverted index over queries: each term has a number, and its queries lie in ``holders[start[k]:start[k + 1]]``."""

    def __init__(self, postings: list[tuple[bytes, int]]):
        self.queries = sorted({query for _, query in postings})
        place = {query: k for k, query in enumerate(self.queries)}
        self.number: dict[bytes, int] = {}
        term = np.array([self.number.setdefault(t, len(self.number)) for t, _ in postings], np.int64)
        self.holders = np.array([place[query] for _, query in postings], np.int64)[np.argsort(term, kind="stable")]
        self.start = np.r_[0, np.cumsum(np.bincount(term, minlength=len(self.number)))].astype(np.int64)


def term_counts(docs: DataFrame, number: Broadcast) -> DataFrame:
    """Per document with terms: ``id``, its number of terms ``n``, and the numbers and counts of those in the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = number.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = Counter(terms(text.as_py()))
                if counts:
                    held = {known[t]: c for t, c in counts.items() if t in known}
                    rows.append((doc_id, counts.total(), list(held), list(held.values())))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COUNTS.types)], schema=COUNTS)

    return docs.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


def batch_scores(batch: pa.RecordBatch, index: QueryIndex, weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some documents of the batch and their scores, one column per query, until all are done."""
    ids = np.array(batch.column(0).to_pylist(), object)
    ends = np.r_[0, np.cumsum(batch.column(2).value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
    term = batch.column(2).flatten().to_numpy().astype(np.int64)
    count = batch.column(3).flatten().to_numpy().astype(np.int64)
    slowdown = 10 + 90 * batch.column(1).to_numpy().astype(np.int64) * n_docs // n_terms
    width = len(index.queries)
    for first in range(0, len(ids), step := max(SCORED_AT_ONCE // width, 1)):
        until = min(first + step, len(ids))
        some = slice(ends[first], ends[until])
        row = np.repeat(np.arange(until - first), np.diff(ends[first:until + 1]))
        gain = weights[term[some]] * (10**9 * count[some] // (1000 * count[some] + 8 * slowdown[first + row]))
        start, held = index.start[term[some]], np.diff(index.start)[term[some]]
        holder = np.arange(held.sum()) + np.repeat(start - np.cumsum(held) + held, held)
        scores = np.zeros((until - first) * width, np.int64)
        np.add.at(scores, np.repeat(row * width, held) + index.holders[holder], np.repeat(gain, held))
        yield ids[first:until], scores.reshape(-1, width)


def best_per_task(counts: DataFrame, index: Broadcast, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """The ``top`` best documents of each query in each task: ``query``, ``id`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = index.value.queries
        heaps: list[list[tuple]] = [[] for _ in queries]
        least = np.ones(len(queries), np.int64)
        for batch in batches:
            for ids, scores in batch_scores(batch, index.value, weights, n_docs, n_terms):
                for row, k in zip(*np.nonzero(scores >= least)):
                    entry = (int(scores[row, k]), -inf if ids[row] is None else -ids[row])
                    if len(heaps[k]) < top:
                        heappush(heaps[k], entry)
                    else:
                        heappushpop(heaps[k], entry)
                        least[k] = heaps[k][0][0]
        rows = [(queries[k], None if key == -inf else -key, score) for k, heap in enumerate(heaps) for score, key in heap]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    return counts.mapInArrow(run, "query long, id long, score long")


def merged(best: DataFrame, top: int) -> DataFrame:
    """The best of all tasks' heaps with their ``rank``, merged in groups of tasks first."""
    order = [F.desc("score"), F.asc_nulls_last("id")]
    some = best.withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).filter(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= top)


def search(docs: DataFrame, postings: DataFrame, top: int) -> DataFrame:
    """Best documents for the queries of ``postings``, few enough to index in memory."""
    spark = docs.sparkSession
    index = QueryIndex([(t.encode(), q) for t, q in postings.toPandas().itertuples(index=False)])
    counts = stage(term_counts(docs, spark.sparkContext.broadcast(index.number)), "term-counts")
    n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(index.number), np.int64)
    for term, held in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False):
        holding[term] = held
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)
    return merged(best_per_task(counts, spark.sparkContext.broadcast(index), weights, n_docs, n_terms, top), top)


def ranked_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                     item_text_col: str = "text", top: int = TOP, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``top`` best documents of each item: item id, ``rank`` from 1, document id and ``score``, all above 0.

    Each row of ``items`` is a query of its own, also where ids repeat.
    """
    queries = stage(items.select(F.monotonically_increasing_id().alias("query"), items[item_col].alias("item"),
                                 F.array_distinct(lower_words(items[item_text_col])).alias("terms")), "queries")
    postings = queries.select(F.explode("terms").alias("term"), "query")
    passes = -(-postings.count() // pass_terms) or 1
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("binary").alias("text"))
    found = [search(rows, postings.filter(F.pmod(F.xxhash64("query"), F.lit(passes)) == turn), top) for turn in range(passes)]
    return reduce(DataFrame.unionByName, found).join(queries, "query").select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def ranked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents of all for each benchmark item."""
    return ranked_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
