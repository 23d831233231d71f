"""Cases that once went wrong: long cells, odd JSON, odd category names, folder tables, reports of a run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from riskframe.operators import models as ml
from riskframe.plans import streams
from riskframe.plans.intake import publish_records, write_validation
from riskframe.sources import csv_lines as csv
from riskframe.spec import HEART

HEADER = "Age,Sex,ChestPainType,RestingBP,Cholesterol,FastingBS,RestingECG,MaxHR,ExerciseAngina,Oldpeak,ST_Slope,HeartDisease"


def upload(spark, rows):
    lines = [HEADER, *rows]
    return spark.createDataFrame([(n, "a.csv", n, line) for n, line in enumerate(lines, 1)],
                                 "line_id long, file_name string, line_no int, line string")


def test_long_quoted_cell_is_read(spark):
    long = "x," * 50_000
    row = csv.csv_scan_raw(upload(spark, [f'50,"{long}",ASY,120,200,0,ST,150,N,1.0,Up,"a ""b"""'])).first()
    assert row["Sex"] == long and row["Age"] == "50" and row["HeartDisease"] == 'a "b"'


def test_categories_may_hold_any_text(spark):
    names = ["__THIS__", "${spark.app.name}", "", "it's", "__unknown"]
    record = {f.name: 1 if f.is_number else "k" for f in HEART.fields}
    rows = [{**record, "line_id": n, "sex": name} for k, name in enumerate(names) for n in range(10 * k, 10 * k + 9 - k)]
    kinds = {f.name: HEART.schema[f.name].dataType.simpleString() for f in HEART.fields}
    df = spark.createDataFrame([(r["line_id"], *[float(r[n]) if k == "double" else r[n] for n, k in kinds.items()]) for r in rows],
                               "line_id long, " + ", ".join(f"{n} {k}" for n, k in kinds.items()))
    model = ml.fit_encoders(df)
    found = {(r["line_id"] // 10, r["sex_idx"]) for r in ml.index_categories(model, df).collect()}
    assert found == {(k, float(k)) for k in range(len(names))}
    assert ml.category_labels(model)["sex"] == names


def test_streams_read_folders_of_part_files(spark, sf0001, tmp_path):
    for table in ("intake_messages", "intake_csv_lines"):
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).repartition(5).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (streams.message_stream_source_job, streams.stream_alerts_over_time_job, streams.stream_publish_csv_uploads_job):
        one, many = job(spark, sf0001), job(spark, str(tmp_path))
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def test_an_empty_topic_gives_no_rows(spark, sf0001, tmp_path):
    messages = spark.read.parquet(os.path.join(sf0001, "intake_messages.parquet"))
    messages.limit(0).write.parquet(str(tmp_path / "intake_messages.parquet"))
    for job in (streams.message_stream_source_job, streams.stream_risk_by_sex_job, streams.score_message_stream_fallback_job):
        assert job(spark, str(tmp_path)).isEmpty()


def test_small_batches_give_the_same_view(spark, sf0001, tmp_path):
    from riskframe.streaming import views
    from riskframe.streaming.consumer import StreamPaths, run_to_end, start_to_folder

    folder = str(tmp_path / "topic")
    spark.read.parquet(os.path.join(sf0001, "intake_messages.parquet")).repartition(4).write.parquet(folder)
    results = []
    for limit in ("1", "100"):
        stream = views.risk_by_sex(views.scored_messages(spark, folder, options={"maxFilesPerTrigger": limit}))
        paths = StreamPaths.under(str(tmp_path / f"run-{limit}"))
        run_to_end(start_to_folder(stream, paths, output_mode="complete"))
        results.append({r["sex"]: r["records"] for r in views.read_latest(spark, paths.output, stream.schema)
                        .groupBy("sex").agg(F.sum("records").alias("records")).collect()})
    assert results[0] == results[1]


def test_valid_output_and_sent_count(spark, tmp_path):
    lines = upload(spark, ["50,M,ASY,120,200,0,ST,150,N,1.0,Up,1", "x,M,ASY,120,200,0,ST,150,N,1.0,Up,1"])
    valid, rejected = write_validation(lines, str(tmp_path / "a"))
    assert valid.columns == ["line_id", "file_name", "line_no", *HEART.names] and valid.count() == 1
    assert [r["reasons"] for r in rejected.collect()] == [["age"]]
    assert publish_records(lines, str(tmp_path / "b"))["sent"] == 1
    assert spark.read.json(str(tmp_path / "b" / "sent")).first()["sent"] == 1


def test_renamed_and_projected_columns(spark):
    from riskframe.operators.store import project_predictions

    renamed = csv.rename_columns(spark.createDataFrame([(1, 2)], "Age int, Other int"))
    assert renamed.columns == ["age", "Other"]
    stored = spark.createDataFrame([("a", "riesgo", 0.5, None, 50, "M", 9)],
                                   "record_id string, prediction_label string, probability double, timestamp timestamp, "
                                   "age int, sex string, extra int")
    out = project_predictions(stored)
    assert "extra" not in out.columns and {"age", "sex", "probability"} <= set(out.columns)
