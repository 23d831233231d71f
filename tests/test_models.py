"""Keyed split, category encoding, feature assembly and model invariants."""

from __future__ import annotations

import hashlib
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskframe.operators import categories as cat
from riskframe.operators import models as ml
from riskframe.plans import models as jobs
from riskframe.sources import csv_lines as C
from riskframe.sources.sinks import load_model, save_model
from riskframe.spec import HEART

SMALL = ml.ForestParams(num_trees=10, max_depth=4)


def _records(spark, rows):
    schema = "line_id bigint, " + HEART.ddl
    return spark.createDataFrame(rows, schema)


# Records made up for the test.
def _row(i, sex="M", cpt="ASY", ecg="Normal", angina="N", slope="Up", hd=1, age=50):
    return (i, age, sex, cpt, 130, 200, 0, ecg, 150, angina, 1.0, slope, hd)


def test_split_is_keyed_md5(spark, sf001):
    got = {r["line_id"]: r["part"] for r in jobs.train_test_split_job(spark, sf001).collect()}
    for line_id, part in got.items():
        digest = hashlib.md5(f"42:{line_id}".encode()).hexdigest()[:4]
        assert part == ("train" if digest < "cccd" else "test")
    again = {r["line_id"]: r["part"] for r in jobs.train_test_split_job(spark, sf001).collect()}
    assert got == again


def test_a_failed_save_leaves_the_old_model(spark, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        load_model(path)
    old, new = (ml.fit_encoders(_records(spark, [_row(1, sex)])) for sex in "MF")
    save_model(old, path)

    class Interrupted:
        def write(self):
            raise ConnectionError("made up for the test")

    with pytest.raises(ConnectionError):
        save_model(Interrupted(), path)
    assert ml.category_labels(load_model(path))["sex"] == ["M"]
    save_model(new, path)
    assert ml.category_labels(load_model(path))["sex"] == ["F"]


def test_more_training_rows_give_more_parts(spark):
    train = _records(spark, [_row(i, hd=i % 3) for i in range(300)])
    few, many = ml.training_rows(train), ml.training_rows(train, part_rows=5)
    assert few.count() == many.count() == 200
    assert (few.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (ml.LEAST_FIT_PARTS, 40)


def test_large_fits_read_alike_rows_one_after_another(spark, monkeypatch):
    train = _records(spark, [_row(i, "MF"[i % 2], slope=["Up", "Flat", "Down"][i % 3], hd=i % 2, age=40 + i % 7) for i in range(400)])

    def parts():
        return ml.training_rows(train).select("sex", "st_slope", "age", "line_id").rdd.glom().collect()

    by_key = parts()
    monkeypatch.setattr(ml, "KEY_ORDERED_ROWS", 399)
    by_fields = parts()
    assert by_key == [sorted(part, key=lambda r: r["line_id"]) for part in by_key]
    assert by_fields == [sorted(part) for part in by_key]


def test_indexes_follow_frequency_then_value(spark):
    train = _records(spark, [_row(1, "M"), _row(2, "M"), _row(3, "F"), _row(4, ""), _row(5, "F"),
                             _row(6, "b"), _row(7, None)])
    enc = ml.fit_encoders(train)
    other = _records(spark, [_row(10, "M"), _row(11, "F"), _row(12, ""), _row(13, "b"), _row(14, "X"),
                             _row(15, None)])
    idx = {r["line_id"]: r["sex_idx"] for r in ml.index_categories(enc, other).collect()}
    # counts: F 2, M 2, "" 1, b 1 -> F, M, "", b; unseen and null get k = 4
    assert idx == {10: 1.0, 11: 0.0, 12: 2.0, 13: 3.0, 14: 4.0, 15: 4.0}
    ohe = {r["line_id"]: r["sex_ohe"] for r in ml.one_hot_encode(enc, other).collect()}
    assert ohe[10] == [0.0, 1.0, 0.0, 0.0, 0.0]
    assert ohe[14] == [0.0, 0.0, 0.0, 0.0, 1.0]


def test_category_table_equals_the_fitted_encoders(spark, sf001):
    train, test = jobs.labelled_split(spark, sf001)
    encoders, both = ml.fit_encoders(train), train.unionByName(test)
    for job, fitted in ((jobs.index_categories_job, ml.index_categories), (jobs.one_hot_encode_job, ml.one_hot_encode)):
        found, expected = job(spark, sf001), fitted(encoders, both)
        assert found.columns == expected.columns and found.count() == expected.count() and found.exceptAll(expected).isEmpty()
    rows = _records(spark, [_row(1, ""), _row(2, None), _row(3, "M"), _row(4, "M"), _row(5, "F")])
    numbers = cat.category_numbers(rows, ["sex"])
    assert {r["value"]: r["number"] for r in numbers.collect()} == {"M": 0.0, "": 1.0, "F": 2.0}
    found = cat.index_categories(_records(spark, [_row(1, "X"), _row(2, None), _row(3, "F")]), numbers, ["sex"])
    assert {r["line_id"]: r["sex_idx"] for r in found.collect()} == {1: 3.0, 2: 3.0, 3: 2.0}


def test_features_length_and_nan_for_missing(spark, sf001):
    feats = jobs.assemble_features_job(spark, sf001)
    lengths = {r[0] for r in feats.select(F.size("features")).distinct().collect()}
    train, _ = jobs.labelled_split(spark, sf001)
    enc = ml.fit_encoders(train)
    k = ml.category_labels(enc)
    assert lengths == {6 + sum(len(v) + 1 for v in k.values())}
    incomplete = feats.filter(~F.col("complete")).first()
    assert incomplete is not None
    assert any(x != x for x in incomplete["features"][:6])


def test_forest_scores_and_round_trip(spark, sf001, tmp_path):
    train, test = jobs.labelled_split(spark, sf001)
    model = ml.fit_forest(train, params=SMALL)
    summary = ml.model_summary(model)
    assert summary["num_trees"] == 10 and summary["num_classes"] == 2
    typed = C.normalize_records(jobs.upload_lines(spark, sf001))
    records = typed.drop("complete")
    scored = ml.score_batch(model, records, keep=["line_id"])
    assert scored.count() == records.count()
    flags = scored.select("line_id", "complete").join(
        typed.select("line_id", F.col("complete").alias("typed_complete")), "line_id")
    assert flags.filter(F.col("complete") != F.col("typed_complete")).count() == 0
    bad = scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)
                        | ((F.col("prediction") == 1.0) != (F.col("probability") > 0.5))).count()
    assert bad == 0
    path = str(tmp_path / "model")
    save_model(model, path)
    save_model(model, path)
    loaded = load_model(path)
    a = ml.score_batch(model, test, keep=["line_id"]).select("line_id", F.col("probability").alias("a"))
    b = ml.score_batch(loaded, test, keep=["line_id"]).select("line_id", F.col("probability").alias("b"))
    assert a.join(b, "line_id").filter(F.col("a") != F.col("b")).count() == 0


def test_training_job_metrics_are_consistent(spark, sf001, tmp_path):
    lines = jobs.upload_lines(spark, sf001)
    paths = jobs.train_and_evaluate(lines, str(tmp_path / "run"), params=SMALL)
    doc = spark.read.json(paths["metrics"]).first()
    cm = doc["confusion_matrix"]
    assert doc["test_rows"] == cm["tp"] + cm["tn"] + cm["fp"] + cm["fn"]
    assert 0.5 < doc["auc_roc"] <= 1.0
    assert os.path.isdir(paths["model"])
    _, test = jobs.labelled_split(spark, sf001)
    assert doc["test_rows"] == test.count()


def test_forest_keeps_node_ids_between_passes(spark, sf0001):
    """Keeping them saves work and changes no score."""
    train, test = jobs.labelled_split(spark, sf0001)
    scores = []
    for params in (SMALL, replace(SMALL, cache_node_ids=False)):
        model = ml.fit_forest(train, params=params)
        scores.append({r["line_id"]: r["probability"] for r in ml.score_batch(model, test, keep=["line_id"]).collect()})
        assert model.stages[-1].getCacheNodeIds() == params.cache_node_ids
    assert ml.ForestParams().cache_node_ids
    assert scores[0] == scores[1]


def test_rows_are_scored_as_dense_vectors_with_the_same_result(spark):
    known = _records(spark, [_row(i, "MF"[i % 2], hd=i % 2, age=40 + i) for i in range(20)])
    model = ml.fit_forest(known, params=SMALL)
    rows = known.union(_records(spark, [_row(20, None, age=None)]))
    # A record has more zero than other slots, so its features are sparse unless they are made dense.
    assert {type(r["features"]).__name__ for r in ml.transformed(model, rows).select("features").collect()} == {"DenseVector"}
    want = {r["line_id"]: r["probability"][1] for r in model.transform(rows).select("line_id", "probability").collect()}
    assert {r["line_id"]: r["probability"] for r in ml.score_batch(model, rows).collect()} == want


def test_rows_with_alike_fields_are_scored_one_after_another(spark):
    rows = _records(spark, [_row(i, "MF"[i % 2], hd=i % 2, age=60 - i) for i in range(20)])
    model = ml.fit_forest(rows, params=SMALL)
    scored = [(r["sex"], r["age"]) for r in ml.score_batch(model, rows.coalesce(1)).collect()]
    assert len(scored) == 20 and scored == sorted(scored)


def test_both_parts_of_the_split_are_read_from_stored_records(spark, sf0001):
    for part in jobs.labelled_split(spark, sf0001):
        assert "RLIKE(" not in part._jdf.queryExecution().optimizedPlan().toString()
