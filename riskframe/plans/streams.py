"""Streaming jobs: the consumer with and without a model, and stream-maintained views.

Each job reads an exported copy of the topic (or the upload table) as a
file stream, runs with ``availableNow`` until the source is drained, and
returns what the sink stored, read back as a batch DataFrame. Output and
checkpoint live in a new run folder, one checkpoint per output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe.plans.intake import LINES_TABLE, PUBLISHED_SCHEMA, upload_lines
from riskframe.plans.models import train_and_evaluate
from riskframe.session import new_run_dir
from riskframe.sources.messages import FILES_PER_BATCH, file_stream, record_id
from riskframe.sources.sinks import load_model, read_batches
from riskframe.streaming import views
from riskframe.streaming.consumer import (
    StreamPaths,
    consumer_stream,
    positions_stream,
    run_consumer,
    run_to_end,
    start_to_folder,
    stamp_processing_time,
)

MESSAGES_FILE = "intake_messages.parquet"
MAIN_TOPIC = "cardio.intake"

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])


def topic_export(tables_dir: str) -> str:
    return os.path.join(tables_dir, MESSAGES_FILE)


def _run(spark: SparkSession, stream: DataFrame, job: str, output_mode: str = "append") -> StreamPaths:
    paths = StreamPaths.under(new_run_dir(spark, job))
    run_to_end(start_to_folder(stream, paths, output_mode=output_mode))
    return paths


def message_stream_source_job(spark, tables_dir, topic: str = MAIN_TOPIC):
    """Every distinct message of one topic, delivered once by the stream."""
    stream = positions_stream(spark, topic_export(tables_dir), topic)
    paths = _run(spark, stream, "source")
    return read_batches(spark, paths.output, stream.schema)


def stamp_processing_time_job(spark, tables_dir, topic: str = MAIN_TOPIC):
    stream = positions_stream(spark, topic_export(tables_dir), topic).select(record_id().alias("record_id"))
    stream = stamp_processing_time(stream)
    paths = _run(spark, stream, "stamp")
    return read_batches(spark, paths.output, stream.schema)


def score_message_stream_fallback_job(spark, tables_dir, topic: str = MAIN_TOPIC):
    """The consumer without a model: every message stored, scored by its own label."""
    paths = StreamPaths.under(new_run_dir(spark, "consumer-label"))
    run_consumer(spark, topic_export(tables_dir), paths, None, topic=topic)
    return read_batches(spark, paths.output, consumer_stream(spark, topic_export(tables_dir), topic=topic).schema)


def score_message_stream_job(spark, tables_dir, topic: str = MAIN_TOPIC):
    """The consumer with the forest saved by the training job, loaded once before the stream starts."""
    run_dir = new_run_dir(spark, "consumer-model")
    trained = train_and_evaluate(upload_lines(spark, tables_dir), os.path.join(run_dir, "training"))
    model = load_model(trained["model"])
    paths = StreamPaths.under(os.path.join(run_dir, "stream"))
    run_consumer(spark, topic_export(tables_dir), paths, model, topic=topic)
    return read_batches(spark, paths.output, consumer_stream(spark, topic_export(tables_dir), model, topic=topic).schema)


def stream_risk_by_sex_job(spark, tables_dir, topic: str = MAIN_TOPIC):
    scored = views.scored_messages(spark, topic_export(tables_dir), topic)
    stream = views.risk_by_sex(scored)
    paths = _run(spark, stream, "risk-by-sex", output_mode="complete")
    return views.read_latest(spark, paths.output, stream.schema)


def stream_alerts_over_time_job(spark, tables_dir, topic: str = MAIN_TOPIC):
    scored = views.scored_messages(spark, topic_export(tables_dir), topic)
    stream = views.alerts_by_hour(scored)
    paths = _run(spark, stream, "alerts-by-hour", output_mode="complete")
    return views.read_latest(spark, paths.output, stream.schema)


def stream_device_volume_job(spark, tables_dir):
    """Running volume per sending device, over all topics."""
    stream = views.device_volume(views.scored_messages(spark, topic_export(tables_dir), topic=None))
    paths = _run(spark, stream, "device-volume", output_mode="complete")
    return views.read_latest(spark, paths.output, stream.schema)


def stream_high_risk_alerts_job(spark, tables_dir, topic: str = MAIN_TOPIC):
    scored = views.scored_messages(spark, topic_export(tables_dir), topic)
    stream = views.high_risk_alerts(scored)
    paths = _run(spark, stream, "alerts")
    return read_batches(spark, paths.output, stream.schema)


def upload_stream(spark: SparkSession, tables_dir: str, options: dict | None = None) -> DataFrame:
    """The upload table as a file stream; a micro-batch takes at most ``FILES_PER_BATCH`` of its files unless ``options`` say otherwise."""
    options = {"maxFilesPerTrigger": str(FILES_PER_BATCH)} | (options or {})
    return file_stream(spark, os.path.join(tables_dir, f"{LINES_TABLE}.parquet"), LINES_SCHEMA, options=options)


def stream_publish_csv_uploads_job(spark, tables_dir, out_dir: str | None = None):
    """Publish each newly arrived upload file's valid records once, checkpointed across restarts."""
    out_dir = out_dir or new_run_dir(spark, "upload-publisher")
    query = (upload_stream(spark, tables_dir).writeStream
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .foreachBatch(views.upload_publisher(out_dir))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return views.read_published(spark, out_dir, "messages", PUBLISHED_SCHEMA)

