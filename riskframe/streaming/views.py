"""Stream-maintained views over the scored topic, and the upload-area publisher.

* running counts by sex and risk label (complete mode, a handful of groups);
* hourly counts by message time, late messages included (complete mode: no
  watermark, so no message is ever dropped; the state holds one row per
  hour and label);
* running message and corrupt-message counts per sending device;
* an append-only alerts table of records scored as risk;
* a publisher that turns each newly arrived upload file into messages.

Complete-mode views store the full result of each micro-batch;
:func:`read_latest` returns the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.messages import message_stream_source, source_messages
from riskframe.sources.sinks import batch_name, finished_batches
from riskframe.sources.versions import new_version
from riskframe.spec import HEART, RecordSpec
from riskframe.streaming.consumer import decoded_stream, label_scored


def scored_messages(spark: SparkSession, source_path: str | None, topic: str | None = "cardio.intake",
                    options: dict | None = None, spec: RecordSpec = HEART, fmt: str = "parquet") -> DataFrame:
    """Label-scored stream rows that still carry the device key and message time.

    A broker (``fmt="kafka"``) delivers each position once, so only exported
    copies, which overlap, keep a state of the positions seen.
    """
    raw = message_stream_source(spark, fmt, source_path, options, topic)
    messages = source_messages(raw, dedupe_positions=fmt != "kafka").withColumnRenamed("timestamp", "message_time")
    return label_scored(decoded_stream(messages, spec, extra=["key", "message_time"]), spec)


def risk_by_sex(scored: DataFrame) -> DataFrame:
    """Running rows, probability sum and probability count per (sex, label); null and empty sex kept."""
    return scored.groupBy("sex", "prediction_label").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("probability").alias("probability_sum"),
        F.count("probability").alias("probability_count"),
    )


def alerts_by_hour(scored: DataFrame, window: str = "1 hour") -> DataFrame:
    """Messages per message-time window and label, however late they arrive."""
    grouped = scored.groupBy(F.window("message_time", window).alias("w"), "prediction_label").agg(
        F.count(F.lit(1)).alias("messages"))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "prediction_label", "messages")


def device_volume(scored: DataFrame) -> DataFrame:
    """Messages and corrupt messages per sending device; messages without a key count as one device, null."""
    return scored.groupBy(F.col("key").alias("device")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("corrupt")).alias("corrupt"))


def high_risk_alerts(scored: DataFrame, positive: str = "riesgo") -> DataFrame:
    """Rows scored as risk, with the device and the message time."""
    return scored.filter(F.col("prediction_label") == positive).select(
        "record_id", F.col("key").alias("device"), "age", "sex", "resting_bp", "cholesterol", "max_hr",
        "oldpeak", "probability", "message_time")


def read_latest(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The newest finished batch of a complete-mode view; no rows when no message has arrived."""
    folders = list(finished_batches(spark, folder).values())
    return spark.read.schema(schema).parquet(folders[-1]) if folders else spark.createDataFrame([], schema)


def read_published(spark: SparkSession, out_dir: str, part: str, schema, before: int | None = None, last: bool = False) -> DataFrame:
    """One ``part`` of what :func:`upload_publisher` wrote: of all finished batches, those ``before`` an id, or only the ``last`` of them."""
    folders = [f"{folder}/{part}" for batch_id, folder in finished_batches(spark, out_dir).items() if before is None or batch_id < before]
    folders = folders[-1:] if last else folders
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upload_publisher(out_dir: str, spec: RecordSpec = HEART, fmt: str = "parquet", options: dict | None = None):
    """A ``foreachBatch`` function publishing the valid records of each micro-batch of upload lines.

    A file's lines may arrive in several micro-batches and in any order. The
    header lines seen so far are kept as a table, and lines wait in another
    until the header of their file has come. Everything a batch writes counts
    once all of it is there, so a rerun batch replaces its first attempt:
    ``headers``, ``waiting`` lines, ``valid`` and ``rejected`` rows and
    ``messages``. With ``fmt="kafka"`` the messages go to the topic in
    ``options`` instead.
    """
    from riskframe.plans.intake import publish_records

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.unionByName(read_published(spark, out_dir, "waiting", batch.schema, batch_id, last=True))
        new_headers = batch.filter(F.col("line_no") == 1)
        headers = read_published(spark, out_dir, "headers", batch.schema, batch_id).unionByName(new_headers)
        data = lines.filter(F.col("line_no") > 1)
        ready = data.join(headers.select("file_name"), "file_name", "left_semi")
        ready = ready.unionByName(headers.join(data.select("file_name"), "file_name", "left_semi"))
        with new_version(spark, out_dir, batch_name(batch_id)) as folder:
            new_headers.write.mode("overwrite").parquet(f"{folder}/headers")
            data.join(headers.select("file_name"), "file_name", "left_anti").select(*batch.columns).write.mode("overwrite").parquet(f"{folder}/waiting")
            publish_records(ready, folder, fmt, options=options, spec=spec)
    return publish
