"""The record topic: reading messages in batch or as a stream, and giving them ids.

A message is identified by its position ``(topic, partition, offset)``.
Exported copies of the topic can overlap, so the same position may appear
more than once; those rows are equal and collapse to one. A sender retry is
the same value at a *new* position and stays its own message.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.offsets import once_per_position
from riskframe.sources.versions import is_folder

POSITION = ["topic", "partition", "offset"]
FILES_PER_BATCH = 256
OFFSETS_PER_BATCH = 5_000_000

MESSAGE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
])


def record_id(topic="topic", partition="partition", offset="offset") -> Column:
    """A stable id from the source position: ``topic:partition:offset``."""
    return F.concat_ws(":", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))


def device(key="key") -> Column:
    """The sending device: the message key read as UTF-8 text, null when absent."""
    return F.col(key).cast("string")


MESSAGE_ID = "message-id"


def message_headers(id_col: str) -> Column:
    """Message headers that carry a stable id, so that readers can tell a message that was sent twice."""
    return F.array(F.struct(F.lit(MESSAGE_ID).alias("key"), F.col(id_col).cast("string").cast("binary").alias("value")))


def without_resent(messages: DataFrame) -> DataFrame:
    """Messages with ``headers``, each id once; those without an id all stay.

    A batch that failed after it had reached the broker is sent again, with
    the same ids at new offsets.
    """
    ids = F.transform(F.filter("headers", lambda h: h["key"] == MESSAGE_ID), lambda h: h["value"])
    marked = messages.withColumn("message_id", F.get(ids, F.lit(0)))
    once = marked.filter(F.col("message_id").isNotNull()).dropDuplicates(["message_id"])
    return once.unionByName(marked.filter(F.col("message_id").isNull())).drop("message_id")


def distinct_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per message position, optionally of one topic only.

    The topic filter is applied before the shuffle, so it reaches the scan.
    """
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    return messages.dropDuplicates(POSITION)


def assign_record_id(messages: DataFrame) -> DataFrame:
    """Distinct message positions with their ``record_id``; equal values keep different ids."""
    return distinct_messages(messages).select(record_id().alias("record_id"), *POSITION)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """A stream over the files of a folder, or over one file, which is read through its folder."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))


def message_stream_source(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                          options: dict | None = None, topic: str | None = "cardio.intake") -> DataFrame:
    """Subscribe to one topic from its earliest message as a streaming DataFrame.

    With ``fmt="kafka"`` the options go to the Kafka source (``subscribe`` and
    ``startingOffsets=earliest`` are filled in). With a file format, ``path``
    names an exported copy of the topic, a folder or one file. A micro-batch
    takes at most ``FILES_PER_BATCH`` files or ``OFFSETS_PER_BATCH`` messages
    unless ``options`` set another limit; every message is still read.
    """
    options = dict(options or {})
    if fmt == "kafka":
        if topic is not None:
            options.setdefault("subscribe", topic)
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("maxOffsetsPerTrigger", str(OFFSETS_PER_BATCH))
        reader = spark.readStream.format("kafka").options(**options)
        return reader.load()
    if path is None:
        raise ValueError("a file source needs a path")
    options.setdefault("maxFilesPerTrigger", str(FILES_PER_BATCH))
    stream = file_stream(spark, path, MESSAGE_SCHEMA, fmt, options)
    return stream if topic is None else stream.filter(F.col("topic") == topic)


def source_messages(stream: DataFrame, dedupe_positions: bool = True) -> DataFrame:
    """Stream messages with their id and device, each position once.

    A broker delivers each position once, so ``dedupe_positions`` is only
    needed when replaying exported copies that overlap. Its state is the
    ranges of offsets seen.
    """
    if dedupe_positions:
        stream = once_per_position(stream)
    return stream.select(
        record_id().alias("record_id"), *POSITION,
        device().alias("key"), "value", "timestamp",
    )
