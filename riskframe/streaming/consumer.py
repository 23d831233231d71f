"""The consumer: score the record topic as a stream and store each micro-batch.

Plan per micro-batch: source messages (each position once) -> decode ->
score (a saved model, or the record's own label) -> risk label -> stamp
the batch's processing time -> write. The writer is a ``foreachBatch``
sink that lists a batch as finished once all of it is stored, so the rerun
of a batch that began but did not commit replaces its first attempt
instead of adding to it, and readers never see half a batch. Together with the checkpoint this gives exactly
one stored row per message across restarts. Each output folder belongs to
one checkpoint: batch ids start again with a new checkpoint.

Executors decode, score and write; no row passes through the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.json_codec import decode_record
from riskframe.functions.values import risk_label
from riskframe.operators.models import score_batch
from riskframe.sources.messages import message_stream_source, source_messages
from riskframe.sources.sinks import write_batch
from riskframe.spec import HEART, RecordSpec

STORE_COLUMNS = ["record_id", *HEART.names, "corrupt"]


@dataclass
class StreamPaths:
    """Where one stream run keeps its output and checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(os.path.join(root, "output"), os.path.join(root, "checkpoint"))


def decoded_stream(messages: DataFrame, spec: RecordSpec = HEART, extra: list[str] | None = None) -> DataFrame:
    """Source messages decoded into record fields plus ``corrupt``."""
    keep = ["record_id", *(extra or [])]
    return decode_record(messages, "value", spec, keep).drop("not_json", "bad_fields")


def label_scored(decoded: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """Score by the record's own label: probability is the label as a double."""
    label = F.col(spec.label)
    return decoded.withColumns({
        "probability": label.cast("double"),
        "prediction_label": risk_label(label, spec.positive_label, spec.negative_label),
        "score_source": F.lit("label"),
    })


def model_scored(decoded: DataFrame, model: PipelineModel, spec: RecordSpec = HEART) -> DataFrame:
    """Score with a fitted pipeline; null fields are scored as missing, with ``complete`` false."""
    keep = [c for c in decoded.columns]
    scored = score_batch(model, decoded, keep=keep, spec=spec)
    return scored.withColumn("score_source", F.lit("model"))


def stamp_processing_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``timestamp``: in a stream, one value per micro-batch (its batch time).

    ``clock`` replaces the current time, for example to replay a fixed time.
    """
    return df.withColumn("timestamp", F.current_timestamp() if clock is None else clock)


def batch_writer(target: str, fmt: str = "parquet", options: dict | None = None):
    """A ``foreachBatch`` function storing each micro-batch as a whole (see module notes)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id, fmt, options)
    return write


QUARANTINE_DETAILS = ["key", "value", "not_json", "bad_fields"]


def diverting_writer(target: str, quarantine: str, fmt: str = "parquet", options: dict | None = None):
    """A ``foreachBatch`` function storing readable rows and diverting corrupt ones to a quarantine table.

    A rerun batch replaces its first attempt in both outputs; a quarantined message never reaches the store.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            stored = batch.filter(~F.col("corrupt")).drop(*QUARANTINE_DETAILS)
            held = batch.filter(F.col("corrupt")).select(
                "record_id", F.col("key").alias("device"), "value",
                F.when(F.col("not_json"), F.lit("not_json")).otherwise(F.lit("bad_fields")).alias("reason"),
                "bad_fields")
            write_batch(stored, target, batch_id, fmt, options)
            write_batch(held, quarantine, batch_id)
        finally:
            batch.unpersist()
    return write


def start_to_folder(stream: DataFrame, paths: StreamPaths, trigger: dict | None = None,
                    output_mode: str = "append", query_name: str | None = None, writer_fn=None):
    """Start a stream writing micro-batch folders under ``paths.output``, checkpointed at ``paths.checkpoint``."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(writer_fn or batch_writer(paths.output)))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes; raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def consumer_stream(spark: SparkSession, source_path: str, model: PipelineModel | None = None,
                    topic: str = "cardio.intake", fmt: str = "parquet", options: dict | None = None,
                    dedupe_positions: bool = True, spec: RecordSpec = HEART,
                    keep_details: bool = False) -> DataFrame:
    """The consumer's streaming plan, from source to stamped rows ready to store.

    ``model=None`` scores by the record's own label. The model, if given, is
    loaded once by the caller before the stream starts. ``keep_details``
    keeps the device key, the raw value and the decode details that a
    quarantine table needs.
    """
    decoded = decoded_consumer_stream(spark, source_path, topic, fmt, options, dedupe_positions, spec, keep_details)
    return ready_to_store(decoded, model, spec)


def decoded_consumer_stream(spark: SparkSession, source_path: str, topic: str = "cardio.intake", fmt: str = "parquet",
                            options: dict | None = None, dedupe_positions: bool = True, spec: RecordSpec = HEART,
                            keep_details: bool = False) -> DataFrame:
    """The consumer's plan up to the scores: decoded messages stamped with their batch's processing time."""
    raw = message_stream_source(spark, fmt, source_path, options, topic)
    messages = source_messages(raw, dedupe_positions)
    extra = ["key", "value"] if keep_details else []
    decoded = decode_record(messages, "value", spec, ["record_id", *extra])
    details = QUARANTINE_DETAILS if keep_details else []
    return stamp_processing_time(decoded.select(*STORE_COLUMNS, *details))


def ready_to_store(decoded: DataFrame, model: PipelineModel | None = None, spec: RecordSpec = HEART) -> DataFrame:
    """Score stamped messages by the model, or by their own label, and put the columns in the store's order."""
    details = [c for c in QUARANTINE_DETAILS if c in decoded.columns]
    if model is None:
        scored = label_scored(decoded, spec)
        cols = [*STORE_COLUMNS, "probability", "prediction_label", "score_source"]
    else:
        scored = model_scored(decoded, model, spec)
        cols = [*STORE_COLUMNS, "complete", "probability", "prediction", "prediction_label", "score_source"]
    return scored.select(*cols, *details, "timestamp")


def run_consumer(spark: SparkSession, source_path: str, paths: StreamPaths, model: PipelineModel | None = None,
                 options: dict | None = None, quarantine: str | None = None, trigger: dict | None = None,
                 store_fmt: str = "parquet", store_options: dict | None = None, **kw):
    """Run the consumer until the source is drained; returns the output folder.

    With a ``trigger`` such as ``{"processingTime": "10 seconds"}`` the
    consumer keeps running instead and the started query is returned.
    ``store_fmt`` and ``store_options`` name another store than files.

    With ``quarantine``, messages whose value breaks the schema go to that
    folder with their reason instead of the store. Calling it again with the
    same ``paths`` resumes from the checkpoint.

    Each micro-batch is scored as a table of its own, whose rows can be put in
    the order in which a model scores them fastest.
    """
    stream = decoded_consumer_stream(spark, source_path, options=options, keep_details=quarantine is not None, **kw)
    write = diverting_writer(paths.output, quarantine, store_fmt, store_options) if quarantine else batch_writer(
        paths.output, store_fmt, store_options)

    def score_and_write(batch: DataFrame, batch_id: int) -> None:
        write(ready_to_store(batch, model, kw.get("spec", HEART)), batch_id)

    query = start_to_folder(stream, paths, trigger, writer_fn=score_and_write)
    if trigger and "availableNow" not in trigger:
        return query
    run_to_end(query)
    return paths.output


def positions_stream(spark: SparkSession, source_path: str, topic: str = "cardio.intake",
                     options: dict | None = None) -> DataFrame:
    """The topic as a stream of distinct messages with key text, value and message time."""
    raw = message_stream_source(spark, "parquet", source_path, options, topic)
    return source_messages(raw).drop("record_id")
