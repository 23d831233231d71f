"""Ingest jobs over uploaded CSV files: scanning, typing, validation and publishing.

The upload table ``intake_csv_lines`` holds one row per physical line. The
producer job reads files by their own headers, types and validates each
line, writes rejected lines with their reasons, and publishes each valid
record as one JSON message.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.json_codec import encode_record
from riskframe.operators.intake import duplicate_upload_files, rejected_row_summary
from riskframe.session import new_run_dir, read_table
from riskframe.sources import csv_lines as csv
from riskframe.sources.messages import message_headers
from riskframe.sources.sinks import message_sink, write_json_lines
from riskframe.spec import HEART, RecordSpec

LINES_TABLE = "intake_csv_lines"

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("value", T.BinaryType(), True),
])


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES_TABLE)


def csv_scan_raw_job(spark, tables_dir):
    return csv.csv_scan_raw(upload_lines(spark, tables_dir))


def csv_scan_inferred_job(spark, tables_dir):
    return csv.csv_scan_inferred(upload_lines(spark, tables_dir))


def rename_columns_job(spark, tables_dir):
    return csv.rename_columns(csv.csv_scan_raw(upload_lines(spark, tables_dir)))


def normalize_records_job(spark, tables_dir):
    return csv.normalize_records(upload_lines(spark, tables_dir))


def encode_messages(records: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """One UTF-8 JSON message value per typed record, nulls kept as JSON nulls."""
    return records.select("line_id", encode_record(spec).alias("value"))


def encode_messages_job(spark, tables_dir):
    return encode_messages(csv.normalize_records(upload_lines(spark, tables_dir)))


def write_validation(lines: DataFrame, out_dir: str, spec: RecordSpec = HEART) -> tuple[DataFrame, DataFrame]:
    """Type and check every line once and return valid records and rejected lines as written.

    The checked lines are written to ``out_dir/checked``; from there the valid
    records go to ``out_dir/valid`` and the rejected lines, with their reasons,
    to ``out_dir/rejected``.
    """
    spark, path = lines.sparkSession, os.path.join(out_dir, "checked")
    checked = csv.checked_lines(lines, spec)
    checked.write.mode("overwrite").parquet(path)
    written = spark.read.schema(checked.schema).parquet(path)
    parts = []
    for name, part in (("valid", csv.valid_part(written, spec)), ("rejected", csv.rejected_part(written))):
        part.write.mode("overwrite").parquet(os.path.join(out_dir, name))
        parts.append(spark.read.schema(part.schema).parquet(os.path.join(out_dir, name)))
    return parts[0], parts[1]


def reject_invalid_records_job(spark, tables_dir, out_dir: str | None = None):
    """Check every line; write valid and rejected rows; return the rejected ones as written."""
    out_dir = out_dir or new_run_dir(spark, "validation")
    _, rejected = write_validation(upload_lines(spark, tables_dir), out_dir)
    return rejected


def rejected_row_summary_job(spark, tables_dir):
    return rejected_row_summary(upload_lines(spark, tables_dir))


def duplicate_upload_files_job(spark, tables_dir):
    return duplicate_upload_files(upload_lines(spark, tables_dir))


def publish_records(lines: DataFrame, out_dir: str, fmt: str = "parquet", target: str | None = None,
                    options: dict | None = None, spec: RecordSpec = HEART) -> dict:
    """The producer job: type and validate uploaded lines, quarantine rejects, publish valid records.

    Messages carry no key, but an id made from ``line_id`` in their headers. With ``fmt="kafka"`` the records go to the topic in
    ``options``; otherwise to the ``target`` folder (by default under
    ``out_dir``). Returns the paths written and the count of messages sent,
    which is also written to ``out_dir/sent`` as a JSON document.
    """
    valid, _ = write_validation(lines, out_dir, spec)
    messages = valid.select("line_id", encode_record(spec).alias("value"), message_headers("line_id").alias("headers"))
    target = target or os.path.join(out_dir, "messages")
    message_sink(messages, fmt, target, options)
    sent = valid.agg(F.count(F.lit(1)).alias("sent"))
    write_json_lines(sent, os.path.join(out_dir, "sent"))
    return {"valid": os.path.join(out_dir, "valid"), "rejected": os.path.join(out_dir, "rejected"), "messages": target,
            "sent": lines.sparkSession.read.schema(sent.schema).json(os.path.join(out_dir, "sent")).first()["sent"]}


def publish_csv_records_job(spark, tables_dir, out_dir: str | None = None):
    """Run the producer job to a message folder and return the published messages."""
    out_dir = out_dir or new_run_dir(spark, "publish")
    result = publish_records(upload_lines(spark, tables_dir), out_dir)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(result["messages"])
