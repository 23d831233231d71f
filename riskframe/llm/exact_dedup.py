"""Exact deduplication that takes frequent texts out before the shuffle.

Texts are equal when they are identical after each run of white space becomes
one space. A frequent-items sketch (the Misra-Gries family) names the digests
that may be frequent, an exact count verifies them, and the verified ones are
broadcast: their rows are decided where they are read. All other digests,
each a small share of the rows by then, go through an ordinary shuffle.

Null text counts as empty text. Of equal rows the one with the smallest id
stays, ids that are null coming last; among rows with the same id one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import SPACES, documents, stage

SKETCH_GROUPS = 64
FREQUENT = 500
SKETCH_ITEMS = 4096


def text_digest(text: Column) -> Column:
    """SHA-256, as lower-case hex, of the text with its white space normalised."""
    normal = F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")
    return F.sha2(normal.cast("binary"), 256)


def heavy_digests(digests: DataFrame, digest: str, rank: str) -> DataFrame:
    """Digests held by more than one row in ``4 * FREQUENT``, with row count and first rank.

    The sketch runs per group of input partitions, and a digest's share in
    one of the groups is at least its share overall, so the union of the
    groups' candidates misses none. At most ``SKETCH_GROUPS * FREQUENT``
    candidates are broadcast for counting, and at most ``4 * FREQUENT``
    digests can pass.
    """
    total = digests.count()
    sketch = F.expr(f"approx_top_k({digest}, {FREQUENT}, {SKETCH_ITEMS})")
    candidates = (
        digests.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("sketch_group"))
        .agg(sketch.alias("top"))
        .select(F.explode("top.item").alias(digest))
        .distinct()
    )
    return (
        digests.join(F.broadcast(candidates), digest)
        .groupBy(digest)
        .agg(F.count(F.lit(1)).alias("heavy_size"), F.min(rank).alias("heavy_first"))
        .filter(F.col("heavy_size") > total / (4 * FREQUENT))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    rank = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                    F.monotonically_increasing_id().alias("row"))
    digests = stage(docs.select(rank.alias("rank"), text_digest(F.col(text_col)).alias("text_sha256")), "digests")
    heavy = stage(heavy_digests(digests, "text_sha256", "rank"), "heavy-digests")
    marked = digests.join(F.broadcast(heavy), "text_sha256", "left")
    frequent = marked.filter(F.col("heavy_size").isNotNull()).select(
        "text_sha256", "rank", F.col("heavy_first").alias("first"), F.col("heavy_size").alias("group_size"))
    same = Window.partitionBy("text_sha256")
    others = marked.filter(F.col("heavy_size").isNull()).select(
        "text_sha256", "rank", F.min("rank").over(same).alias("first"), F.count(F.lit(1)).over(same).alias("group_size"))
    return frequent.unionByName(others).select(
        F.col("rank.id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("rank.row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without exact duplicates, columns unchanged.

    Copies of frequent texts are dropped before any shuffle, all but the rows
    with the smallest id; whole rows of the other texts move once.
    """
    rank = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), rank.alias("rank"),
                        text_digest(docs[text_col]).alias("digest"))
    heavy = stage(heavy_digests(stage(keyed.select("digest", "rank"), "digests"), "digest", "rank"), "heavy-digests")
    marked = keyed.join(F.broadcast(heavy), "digest", "left").filter(
        F.col("heavy_first").isNull() | F.col("rank").eqNullSafe(F.col("heavy_first")))
    first = Window.partitionBy("digest").orderBy("rank")
    return marked.withColumn("place", F.row_number().over(first)).filter("place = 1").select("doc.*")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-duplicate groups of all documents, dropped rows included."""
    return exact_duplicates(documents(spark, tables_dir))
