"""Sinks: distributed writers for messages, metrics, exports, models and micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.versions import finished_versions, new_version


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write rows as JSON lines, nulls kept as JSON null. Executors write; nothing passes the driver."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def message_sink(df: DataFrame, fmt: str = "parquet", target: str | None = None,
                 options: dict | None = None) -> None:
    """Publish rows with a ``value`` column (and optional ``key`` and ``headers``) as messages.

    ``fmt="kafka"`` writes to the topic named by the ``topic`` option with
    ``acks=all`` and three retries unless set otherwise. A file format writes
    the messages to the ``target`` folder, which a file stream can replay.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("kafka.acks", "all")
        options.setdefault("kafka.retries", "3")
        cols = [c for c in ("key", "value", "headers") if c in df.columns]
        df.select(*cols).write.format("kafka").options(**options).save()
        return
    if target is None:
        raise ValueError("a file sink needs a target folder")
    df.write.mode("overwrite").format(fmt).options(**options).save(target)


def metrics_sink(metrics: DataFrame, path: str) -> str:
    """Write one metrics row as a JSON document with a nested confusion matrix."""
    return write_json_lines(metrics.coalesce(1), path)


FILE_FORMATS = ("parquet", "orc", "json", "csv")


def write_batch(df: DataFrame, target: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch; readers see it once all of it is there.

    The rerun of a batch replaces its first attempt (see
    :mod:`riskframe.sources.versions`), so no row is stored twice.

    Any other format is a database connector: it appends through ``options``
    and ``target`` is not used. The connector's own upsert by ``record_id``
    then keeps a rerun from storing rows twice.
    """
    if fmt not in FILE_FORMATS:
        df.write.format(fmt).options(**(options or {})).mode("append").save()
        return
    with new_version(df.sparkSession, target, batch_name(batch_id)) as folder:
        df.write.mode("overwrite").format(fmt).save(folder)


def batch_name(batch_id: int) -> str:
    return f"batch_id={batch_id}"


def finished_batches(spark, target: str) -> dict[int, str]:
    """The folder of each finished batch, in the order of their ids."""
    batches = {int(name.split("=")[1]): folder for name, folder in finished_versions(spark, target).items()}
    return dict(sorted(batches.items()))


def read_batches(spark, target: str, schema=None, fmt: str = "parquet", before: int | None = None) -> DataFrame:
    """All finished batches written by :func:`write_batch`, or those with an id below ``before``.

    With a schema, a target without a finished batch reads as an empty table.
    """
    folders = [folder for batch_id, folder in finished_batches(spark, target).items() if before is None or batch_id < before]
    if schema is not None and not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    return (reader if schema is None else reader.schema(schema)).load(folders)


def save_model(model, path: str) -> str:
    """Save a fitted pipeline as the newest version at the path; the one before stays loadable until then."""
    with new_version(SparkSession.active(), path, "model") as folder:
        model.write().overwrite().save(folder)
    return path


def load_model(path: str):
    """Load the newest saved pipeline; a missing or unreadable model raises."""
    from pyspark.ml import PipelineModel

    versions = finished_versions(SparkSession.active(), path)
    if "model" not in versions:
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(versions["model"])
