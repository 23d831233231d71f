"""Mixing sources to target weights on a low-discrepancy schedule.

Each source's documents are laid end to end in a seeded random order and cut
into blocks of equally many words. Slot ``i`` of the mix draws the fractional
part of ``(i + 1)`` times the golden ratio and looks it up in the sources'
cumulative target shares; the slot's rank among its source's slots names the
block that it takes. Every stretch of the mix therefore holds the sources near
their shares. A source whose target is above its size starts again from its
first document. A document that a block boundary or the target cuts is taken
in parts, at word boundaries.

Only blocks with a slot are taken, but for each source's last few: the
schedule may fall short of a share by the logarithm of its length, and those
blocks close the mix, so that the targets are met to the word.

Null is a source of its own. Rows without words are never taken. Repeated rows
are mixed as separate documents.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import documents, stage, word_count

GOLDEN = (5 ** 0.5 - 1) / 2
BLOCK_WORDS = 16384
#: Where only words are counted, blocks can be small, as no text is cut.
COUNTED_BLOCK_WORDS = 1024
ORDER_BUCKETS = 4096
SLOT_CHUNK = 65536
#: Up to so many slots, the schedule is sent to the texts; beyond, texts and schedule are shuffled to meet.
SENT_SLOTS = 500_000
#: Fewest slots worth a partition of their own.
PARTITION_SLOTS = 16
SHARE_CELLS = 1024
WEIGHT_CYCLE = (5, 2, 1)
UNIT = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def measured_documents(docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source", seed: int = 42) -> DataFrame:
    """The columns ``keep`` as a struct ``doc``, with source, size in words and place in the shuffled order."""
    place = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])
    return docs.select(
        F.struct(*[docs[c] for c in keep]).alias("doc"), docs[source_col].alias("source"),
        F.coalesce(F.concat(F.lit("="), docs[source_col]), F.lit("")).alias("source_key"),
        word_count(docs[text_col]).alias("size"), place.alias("place"),
        F.pmod(place, F.lit(ORDER_BUCKETS)).alias("bucket"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHT_CYCLE, share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Each source's ``target`` number of words, from rows of ``source`` and ``source_size``.

    ``weights`` repeat over the sources in code-point order, null last, and
    divide ``share`` times all words. A target stops at ``repeats`` times the
    source's size and the excess goes to the others by weight. With the sources
    in the order in which they fill up, the common level per weight is the
    highest of those found by taking the first 0, 1, 2, ... sources as full.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights)))
    limit = repeats * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighed.withColumn("level", (share * total - full) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.select(*sizes.columns, F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def scheduled_slots(targets: DataFrame, slots: int) -> DataFrame:
    """One row per slot of the mix: ``slot``, the source it falls to and its ``block`` of that source.

    Cumulative shares are looked up through equal cells of [0, 1), and ranks
    are counted per chunk of slots first, so no source's slots meet in one task.
    """
    order = Window.orderBy("source_key")
    upto = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shares = targets.filter("target > 0").select(
        "source_key", F.when(F.lead("source_key").over(order).isNull(), F.lit(1.0))
        .otherwise(upto / F.sum("target").over(Window.partitionBy())).alias("high"))
    ranges = shares.withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
    cell = lambda x: F.least(F.floor(x * SHARE_CELLS), F.lit(SHARE_CELLS - 1))
    cells = ranges.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    drawn = (
        targets.sparkSession.range(slots)
        .select(F.col("id").alias("slot"), F.expr("id div %d" % SLOT_CHUNK).alias("chunk"),
                ((F.col("id") + 1) * GOLDEN % 1).alias("point"))
        .withColumn("cell", cell(F.col("point")))
        .join(cells, "cell")
        .filter("point >= low AND point < high")
        .select("slot", "chunk", "source_key")
    )
    earlier = Window.partitionBy("source_key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = drawn.groupBy("source_key", "chunk").agg(F.count(F.lit(1)).alias("n")).select(
        "source_key", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("source_key", "chunk").orderBy("slot")
    return drawn.join(chunks, ["source_key", "chunk"]).select(
        "source_key", "slot", (F.col("earlier") + F.row_number().over(within) - 1).alias("block"))


def shortfall(slots: int) -> int:
    """How many slots a source may have fewer than its share of the first ``slots``."""
    return ceil(2 + log(slots + 1))


def mix(measured: DataFrame, weights: tuple[float, ...] = WEIGHT_CYCLE, share: float = 1.5, repeats: int = 2,
        block_words: int = BLOCK_WORDS, sent_slots: int = 0) -> tuple[DataFrame, DataFrame, int]:
    """The mix, the documents outside it and the number of slots, from the rows of :func:`measured_documents`.

    The mix has one row per part of a document in a slot: ``doc``, ``slot``,
    its words ``word_from`` (counted from 0) up to ``word_to``, with ``start``,
    ``size``, ``source_size`` and ``target``. A schedule of up to ``sent_slots`` slots is broadcast.
    """
    buckets = stage(measured.groupBy("source_key", "bucket").agg(
        F.first("source").alias("source"), F.sum("size").alias("words")), "source-words")
    sizes = buckets.groupBy("source_key", "source").agg(F.sum("words").alias("source_size"))
    targets = stage(source_targets(sizes, weights, share, repeats), "source-targets")
    goal = F.round("target").cast("long")
    total = targets.agg(F.sum(goal)).first()[0] or 0
    slots = -(-total // block_words)
    sure_slots = F.floor(slots * F.col("target") / (total or 1)) - shortfall(slots)

    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.select("source_key", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("bucket_start"))
        .join(targets.select("source_key", "source_size", "target", goal.alias("goal")), "source_key")
    )
    before = Window.partitionBy("source_key", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = measured.drop("source").join(starts, ["source_key", "bucket"]).withColumn(
        "start", F.col("bucket_start") + F.coalesce(F.sum("size").over(before), F.lit(0)))
    inside = (F.col("size") > 0) & (F.col("start") < F.col("goal"))

    begin = F.col("start") + F.col("round") * F.col("source_size")
    end = F.least(begin + F.col("size"), F.col("goal"))
    parts = (
        laid.filter(inside)
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("begin", begin).withColumn("end", end).filter("begin < end")
        .withColumn("block", F.explode(F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}"))))
    )
    cut = F.col("block") * block_words
    schedule = scheduled_slots(targets, slots)
    schedule = F.broadcast(schedule) if slots <= sent_slots else schedule
    placed = parts.join(schedule, ["source_key", "block"], "left").filter(F.col("slot").isNotNull() | (F.col("block") >= sure_slots))
    mixed = placed.select(
        "doc", F.coalesce("slot", F.lit(slots)).alias("slot"), "source_key", "start", "size", "source_size", "target",
        (F.greatest("begin", cut) - F.col("begin")).alias("word_from"),
        (F.least("end", cut + block_words) - F.col("begin")).alias("word_to"))
    return mixed, laid.filter(~inside), slots


def words_between(text: Column, size: Column, first: Column, last: Column) -> Column:
    """The words ``first`` up to ``last`` of a text with the white space behind them; whole texts stay as they are."""
    units = F.regexp_extract_all(text, F.lit(UNIT), F.lit(0))
    part = F.array_join(F.slice(units, (first + 1).cast("int"), (last - first).cast("int")), "")
    return F.when((first == 0) & (last == size), text).otherwise(part)


def mixed_documents(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", **options) -> DataFrame:
    """The mix as documents, in slot order within and across partitions, so that written files hold it in order.

    Columns as given; a document taken twice is there twice, and one taken in
    parts has a row for each part. ``length_col``, where present, is the new
    text's length.
    """
    mixed, _, slots = mix(measured_documents(docs, docs.columns), sent_slots=SENT_SLOTS, **options)
    text = words_between(F.col("doc")[text_col], F.col("size"), F.col("word_from"), F.col("word_to"))
    changed = {text_col: F.col("part")}
    if length_col in docs.columns:
        changed[length_col] = F.length("part").cast(docs.schema[length_col].dataType)
    cut = mixed.select("doc", "slot", text.alias("part")).select(
        "slot", F.struct(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]).alias("doc"))
    parts = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), slots // PARTITION_SLOTS + 1)
    stretch = F.expr(f"slot * {parts} div {slots + 1}").cast("int")
    return cut.repartitionById(parts, stretch).sortWithinPartitions("slot").select("doc.*")


def taken_words(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: size, its source's size and target, and the words that the mix takes of it."""
    mixed, others, _ = mix(stage(measured_documents(docs, [id_col]), "sizes"), **options)
    facts = [F.col("doc")[id_col].alias(id_col), "size", "source_size", "target"]
    taken = (
        mixed.groupBy("source_key", "start", "doc", "size", "source_size", "target")
        .agg(F.sum(F.col("word_to") - F.col("word_from")).alias("taken"))
    )
    return taken.select(*facts, "taken").unionByName(others.select(*facts, F.lit(0).cast("long").alias("taken")))


def mixed_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return taken_words(documents(spark, tables_dir), block_words=COUNTED_BLOCK_WORDS)
