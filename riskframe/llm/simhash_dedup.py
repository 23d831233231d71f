"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has bit k set when more than half of the text's word shingles
have it set in their hash. Fingerprints link when they differ in a few bits,
and linked ones form components.

The search covers all pairs without comparing all pairs. With at most d
differing bits, one of d + 1 slices of the fingerprint is equal, so each
distinct fingerprint goes once to the group of each of its slices. Groups too
large for one task are split again by slices of the remaining bits. Within a
group the Gray-order index of :mod:`riskframe.llm.hamming_index` finds the
links, and each fingerprint leaves with one edge to the first of its
component, however many links it has.

Null text counts as empty. Texts without words have fingerprint zero and link
like any other. Texts with fewer words than a shingle are hashed whole. Rows
without an id get a fingerprint, and a component only through equal or linked
fingerprints that have an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskframe.llm.components import connected_components
from riskframe.llm.hamming_index import group_roots
from riskframe.llm.tables import documents, stage

SHINGLE_WORDS = 3
MAX_BITS = 2
GROUP_LIMIT = 1_000
SLICINGS = 3
BATCH_CODES = 200_000
HASH_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text's word shingles in lower case, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(len(words) - shingle + 1, 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, n, HASH_BLOCK):
        hashes = [xxh64_intdigest(flat[a:b], 42) for a, b in zip(starts[k:k + HASH_BLOCK], ends[k:k + HASH_BLOCK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Id and fingerprint ``code`` per row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["id", "code"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, code long")


def slice_masks(parts: int, depth: int) -> list[int]:
    """Signed bit masks: one per slice, then one per slice of each slice's other bits, ``depth`` times."""
    masks = [0]
    for _ in range(depth):
        free = [[bit for bit in range(64) if not mask >> bit & 1] for mask in masks]
        masks = [mask | sum(1 << bit for bit in bits[k::parts]) for mask, bits in zip(masks, free) for k in range(parts)]
    return [mask - (mask >> 63 << 64) for mask in masks]


def sliced(codes: DataFrame, parts: int, depth: int) -> DataFrame:
    """Each row once per mask below its own: ``path`` numbers the mask, ``key`` is a hash of the code's bits in it."""
    masks = F.array(*[F.lit(mask).cast("long") for mask in slice_masks(parts, depth)])
    path = F.explode(F.sequence(F.col("path") * parts, F.col("path") * parts + parts - 1)).alias("path")
    return codes.select("id", "code", path).withColumn(
        "key", F.xxhash64("path", F.col("code").bitwiseAND(F.get(masks, F.col("path")))))


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` between ids that connect all codes within ``max_bits``; ``codes`` has one row per code.

    A group key is a hash of the fixed bits; two groups that happen to share
    one are searched together, which costs time and changes nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def edges() -> pa.RecordBatch:
            key, code, ids = (np.concatenate(x) for x in zip(*held))
            order, root = group_roots(key, code.view(np.uint64), max_bits)
            moved = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(ids[order][moved]), pa.array(ids[order][root[moved]])], ["a", "b"])

        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            if rows >= BATCH_CODES:
                same = int(np.searchsorted(columns[0], held[-1][0][-1], "right"))
                held.append([c[:same] for c in columns])
                columns = [c[same:] for c in columns]
                if len(columns[0]):
                    yield edges()
                    held, rows = [], 0
            if len(columns[0]):
                held.append(columns)
                rows += len(columns[0])
        if held:
            yield edges()

    found, rest = [], codes.withColumn("path", F.lit(0))
    for depth in range(1, SLICINGS + 1):
        keyed = stage(sliced(rest, max_bits + 1, depth), "fingerprint-slices")
        sizes = stage(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "slice-sizes")
        groups = keyed.join(sizes, "key")
        small = F.lit(depth == SLICINGS) | (F.col("n") <= GROUP_LIMIT)
        found.append(groups.filter(small))
        rest = groups.filter(~small)
        if sizes.filter(~small).isEmpty():
            break
    edges = [part.select("key", "code", "id").repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")
             for part in found]
    return reduce(DataFrame.unionByName, edges)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Per input row: id, ``fingerprint`` as 16 hex digits, and ``component_id``, the smallest id reachable."""
    marked = stage(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    codes = stage(marked.groupBy("code").agg(F.min("id").alias("id")), "distinct-fingerprints")
    found = connected_components(near_links(codes.filter("id IS NOT NULL"), max_bits))
    components = codes.join(found, codes["id"] == found["a"], "left").select(
        "code", F.coalesce("b", "id").alias("component_id"))
    return marked.join(components, "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input rows with one id per component, columns unchanged.

    Rows that share an id stay or go together: they go when none of them is
    the first of its component. Rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    dropped = found.groupBy(id_col).agg(F.max(F.col("component_id") == F.col(id_col)).alias("first")).filter("NOT first")
    return docs.join(stage(dropped.select(id_col), "near-duplicates"), id_col, "left_anti")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, tables_dir))
