"""Finds benchmark passages in training documents by winnowed fingerprints.

A passage is a run of ``window`` consecutive words of a benchmark item; an item
with fewer words is one passage. Winnowing keeps, for each window of words, the
smallest hash among its shorter word runs. Equal windows keep equal hashes, so
a passage inside a document always shares a fingerprint with the benchmark.
Only windows around a shared fingerprint are compared word by word.

Words are runs of digits, letters a to z in either case, and characters beyond
ASCII. Null texts have no words, and items without words have no passages. An
item without an id counts under an empty id. Repeated documents each get a
row, repeated items count once, and empty tables give no rows or no hits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import LETTERS, documents, lower_words, stage
from riskframe.session import read_table

WINDOW_WORDS = 10
#: Benchmark fingerprints that are broadcast at once; more are searched in several passes.
PASS_PRINTS = 1_000_000


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time, also inside lambda functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def window_prints(words: Column, window: int) -> Column:
    """Winnowed fingerprints of a word list: ``print``, the first window (from 1) that keeps it, and ``size``, the window's words.

    The low bits of a hash hold its position, which tells equal neighbouring
    word runs apart; a fingerprint is the hash without them.
    """
    run = (window + 1) // 2
    runs = window - run + 1
    place = (1 << runs.bit_length()) - 1
    bits = runs.bit_length()

    def hashed(k: Column) -> Column:
        return F.shiftleft(F.xxhash64(F.lit(window), F.slice(words, k, F.lit(run))), bits).bitwiseOR(k.bitwiseAND(F.lit(place)).cast("long"))

    def kept(least: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(least)), lambda k: (k == 1) | (F.get(least, k - 1) != F.get(least, k - 2)))
        return F.transform(starts, lambda k: F.struct(
            F.shiftright(F.get(least, k - 1), bits).alias("print"), k.alias("start"), F.lit(window).alias("size")))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (run - 1)), hashed)
    windows = F.sequence(F.lit(1), F.size(words) - (window - 1))
    prints = once(hashes, lambda h: once(F.transform(windows, lambda k: F.array_min(F.slice(h, k, F.lit(runs)))), kept))
    return F.when(F.size(words) >= window, prints).otherwise(F.array().cast("array<struct<print:bigint,start:int,size:int>>"))


def window_text(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def covered(spans: Column) -> Column:
    """Number of words inside any of the ``spans``, an array of (start, size)."""
    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        new = F.greatest(end - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(end, seen["end"]).alias("end"), (seen["words"] + new).alias("words"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")), add)["words"]


def benchmark_passages(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct passage with the key of the set of items that hold it, and those sets."""
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1))
    holders = (
        items.select("item", "words", "size", starts.alias("start"))
        .groupBy(window_text(F.col("words"), F.col("start"), F.col("size")).alias("passage"))
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .withColumn("holders", F.sha2(F.array_join("items", ","), 256))
    )
    holders = stage(holders, "benchmark-passages")
    return holders.select("passage", "holders"), holders.select("holders", "items").dropDuplicates(["holders"])


def shared_windows(docs: DataFrame, prints: DataFrame, sizes: list[int], pass_prints: int) -> DataFrame:
    """Windows of the documents (``text_key``, ``words``) that may be benchmark passages: key, ``start``, ``size`` and ``passage``."""
    marked = docs.withColumn("prints", F.concat(*[window_prints(F.col("words"), n) for n in sizes]))
    # An outer generator, as Spark would filter on the prints of an inner one before it and compute them again for each condition.
    marked = marked.select("text_key", "words", F.explode_outer("prints").alias("at")).select("text_key", "words", "at.*")
    passes = -(-prints.count() // pass_prints) or 1
    last = F.least(F.col("start") + F.col("size") - F.floor((F.col("size") + 1) / 2).cast("int"), F.size("words") - F.col("size") + 1)

    def searched(turn: int) -> DataFrame:
        some = F.broadcast(prints.filter(F.pmod("print", F.lit(passes)) == turn))
        return (
            marked.join(some, "print")
            .select("text_key", "words", "size", F.explode(F.sequence("start", last)).alias("start"))
            .select("text_key", "start", "size", window_text(F.col("words"), F.col("start"), F.col("size")).alias("passage"))
        )

    return reduce(DataFrame.unionByName, [searched(turn) for turn in range(passes)])


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS, pass_prints: int = PASS_PRINTS) -> DataFrame:
    """One row per document: words, words inside benchmark passages, and the items whose passages occur.

    ``items_sha256`` is the hash of the items' ids, sorted as text and joined by commas.
    """
    items = items.select(F.coalesce(items[item_col].cast("string"), F.lit("")).alias("item"), lower_words(items[item_text_col]).alias("words"))
    items = stage(items.filter(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window))), "benchmark-items")
    sizes = [r["size"] for r in items.select("size").distinct().collect()] or [window]
    own = [F.when(F.col("size") == n, window_prints(F.col("words"), n)) for n in sizes]
    prints = stage(items.select(F.explode(F.coalesce(*own)).alias("at")).select("at.print").distinct(), "benchmark-prints")
    passages, holders = benchmark_passages(items)

    text_key = F.sha2(F.coalesce(docs[text_col], F.lit("")).cast("binary"), 256).alias("text_key")
    windows = shared_windows(docs.select(text_key, lower_words(docs[text_col]).alias("words")), prints, sizes, pass_prints)
    found = stage(
        windows.join(passages, "passage").groupBy("text_key")
        .agg(covered(F.collect_set(F.struct("start", "size"))).alias("n_hit"), F.array_sort(F.collect_set("holders")).alias("sets")),
        "contaminated-texts")
    named = (
        found.select("sets").distinct().select("sets", F.explode("sets").alias("holders")).join(holders, "holders")
        .groupBy("sets").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .select("sets", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    )
    counted = docs.select(docs[id_col], text_key, F.coalesce(F.regexp_count(docs[text_col], F.lit(LETTERS)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found.join(named, "sets"), "text_key", "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
