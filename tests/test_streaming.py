"""Streaming jobs: stream output equals batch output, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.plans.intake import PUBLISHED_SCHEMA, publish_records
from riskframe.sources.csv_lines import checked_lines
from riskframe.sources.messages import file_stream, message_stream_source, source_messages, without_resent
from riskframe.sources.offsets import in_ranges, merged_ranges
from riskframe.sources.sinks import finished_batches, read_batches, write_batch
from riskframe.sources.versions import new_version
from riskframe.spec import HEART
from riskframe.streaming import views
from riskframe.streaming.consumer import StreamPaths, run_to_end, start_to_folder

TOPIC = "cardio.intake"
STORED = ["record_id", *HEART.names, "corrupt", "probability", "prediction_label", "score_source"]


def _stage(spark, tables_dir, folder, files=3):
    msgs = spark.read.parquet(os.path.join(tables_dir, "intake_messages.parquet"))
    msgs.repartition(files, "partition").write.parquet(folder)
    return folder


def test_readers_see_no_unfinished_batch(spark, tmp_path):
    target, first, second = str(tmp_path), spark.range(3), spark.range(10, 14)
    write_batch(first, target, 0)
    with pytest.raises(ConnectionError), new_version(spark, target, "batch_id=0") as folder:
        second.write.parquet(folder)
        raise ConnectionError("made up for the test")
    assert read_batches(spark, target).count() == 3
    write_batch(second, target, 0)
    write_batch(first.limit(0), target, 1)
    assert {r["id"] for r in read_batches(spark, target).collect()} == {10, 11, 12, 13}


def test_offset_ranges_equal_a_set():
    rng, seen = np.random.default_rng(3), set()
    starts = ends = np.array([], np.int64)
    for _ in range(60):
        offsets = np.unique(rng.integers(0, 300, rng.integers(0, 25)))
        known = in_ranges(offsets, starts, ends)
        assert known.tolist() == [o in seen for o in offsets.tolist()]
        starts, ends = merged_ranges(np.r_[starts, offsets[~known]], np.r_[ends, offsets[~known] + 1])
        seen |= set(offsets.tolist())
        assert {o for a, b in zip(starts, ends) for o in range(a, b)} == seen and (starts[1:] > ends[:-1]).all()


def test_overlapping_exports_count_once_with_a_small_state(spark, tmp_path):
    # Made-up messages: two exports of a topic without gaps that share half of their rows.
    rows = spark.range(4000).selectExpr("id % 2000 AS id").selectExpr("id % 2000 AS offset", "CAST(id % 2000 DIV 1000 AS INT) AS partition", "'t' AS topic", "CAST(NULL AS BINARY) AS key",
                                        "CAST(CAST(id AS STRING) AS BINARY) AS value", "TIMESTAMP '0001-01-01 00:00:00' AS timestamp", "0 AS timestamp_type")
    for part in ("offset < 1500", "offset >= 500"):
        rows.filter(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    stream = source_messages(message_stream_source(spark, path=str(tmp_path / "topic"), topic="t", options={"maxFilesPerTrigger": "1"}))
    paths = StreamPaths.under(str(tmp_path / "out"))
    query = start_to_folder(stream, paths)
    run_to_end(query)
    stored = read_batches(spark, paths.output)
    assert stored.count() == 2000 and stored.exceptAll(rows.distinct().select(F.concat_ws(":", "topic", "partition", "offset").alias("record_id"), *stored.columns[1:4],
                                                                            F.col("key").cast("string").alias("key"), "value", "timestamp")).isEmpty()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_resent_messages_count_once(spark, sf0001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf0001, "intake_csv_lines.parquet"))
    sent = [spark.read.parquet(publish_records(lines, str(tmp_path / name))["messages"]) for name in ("first", "again")]
    other = sent[0].limit(2).withColumn("headers", F.array().cast(sent[0].schema["headers"].dataType))
    once = without_resent(sent[0].unionByName(sent[1]).unionByName(other))
    assert once.count() == sent[0].count() + 2


def test_upload_stream_publishes_like_the_batch_job(spark, sf0001, tmp_path):
    from riskframe.plans.streams import stream_publish_csv_uploads_job

    streamed = stream_publish_csv_uploads_job(spark, sf0001, str(tmp_path / "pub"))
    lines = spark.read.parquet(os.path.join(sf0001, "intake_csv_lines.parquet"))
    result = publish_records(lines, str(tmp_path / "batch"))
    batch = spark.read.schema(PUBLISHED_SCHEMA).parquet(result["messages"])
    assert result["sent"] == batch.count() == streamed.count()
    assert streamed.exceptAll(batch).count() == 0


def test_upload_lines_wait_for_their_header(spark, sf0001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf0001, "intake_csv_lines.parquet"))
    late = F.when(F.col("line_no") == 1, F.crc32("file_name") % 3).otherwise(F.col("line_no") % 3)
    for part in range(3):
        lines.filter(late == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "uploads.parquet"))
    headless = lines.limit(1).selectExpr("-1L AS line_id", "'made-up.csv' AS file_name", "2 AS line_no", "'57,M' AS line")
    headless.write.mode("append").parquet(str(tmp_path / "uploads.parquet"))
    stream = file_stream(spark, str(tmp_path / "uploads.parquet"), lines.schema, options={"maxFilesPerTrigger": "1"})
    out = str(tmp_path / "out")
    run_to_end(start_to_folder(stream, StreamPaths(out, str(tmp_path / "checkpoint")), writer_fn=views.upload_publisher(out)))
    assert len(finished_batches(spark, out)) == 4
    found = views.read_published(spark, out, "messages", PUBLISHED_SCHEMA)
    batch = spark.read.schema(PUBLISHED_SCHEMA).parquet(publish_records(lines, str(tmp_path / "batch"))["messages"])
    assert found.exceptAll(batch).isEmpty() and batch.exceptAll(found).isEmpty()
    assert [r["line_id"] for r in views.read_published(spark, out, "waiting", lines.schema, last=True).collect()] == [-1]
    assert [r["reasons"] for r in checked_lines(headless).collect()] == [["no_header"]]
