"""Model jobs over uploaded CSV records: split, encoders, forest, scoring, training.

Every job starts from the valid rows of the producer's validation (so the
encoders and the model never see a line that failed to parse), keeps labels
0 and 1 for fitting, and splits by a seeded hash of ``line_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import categories as cat
from riskframe.operators import evaluation as ev
from riskframe.operators import models as ml
from riskframe.plans.intake import upload_lines
from riskframe.session import new_run_dir, written
from riskframe.sources import csv_lines as csv
from riskframe.sources.sinks import load_model, metrics_sink, save_model
from riskframe.spec import HEART

CATEGORIES = [f.name for f in HEART.categorical_fields]


def stored_records(lines: DataFrame) -> DataFrame:
    """Valid labelled records, stored as a table, so that jobs which read them several times parse each line once."""
    valid, _ = csv.split_valid_rejected(lines)
    return written(ml.labelled_records(valid), new_run_dir(lines.sparkSession, "labelled"))


def labelled_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return ml.train_test_split(stored_records(upload_lines(spark, tables_dir)))


def train_test_split_job(spark, tables_dir):
    valid, _ = csv.split_valid_rejected(upload_lines(spark, tables_dir))
    return ml.labelled_records(valid).select("line_id", ml.split_part("line_id").alias("part"))


def _records_and_encoders(spark, tables_dir):
    train, _ = labelled_split(spark, tables_dir)
    records = csv.normalize_records(upload_lines(spark, tables_dir))
    return records, ml.fit_encoders(train)


def _labelled_and_numbers(spark, tables_dir):
    """Labelled records, and the category numbers of their training part, stored as a table."""
    valid, _ = csv.split_valid_rejected(upload_lines(spark, tables_dir))
    labelled = ml.labelled_records(valid)
    numbers = cat.category_numbers(ml.train_test_split(labelled)[0], CATEGORIES)
    return labelled, written(numbers, os.path.join(new_run_dir(spark, "categories"), "numbers"))


def index_categories_job(spark, tables_dir):
    """Category indexes, numbered on the training part, for every record of both parts."""
    labelled, numbers = _labelled_and_numbers(spark, tables_dir)
    return cat.index_categories(labelled, numbers, CATEGORIES)


def one_hot_encode_job(spark, tables_dir):
    labelled, numbers = _labelled_and_numbers(spark, tables_dir)
    return cat.one_hot_encode(cat.index_categories(labelled, numbers, CATEGORIES), numbers, CATEGORIES)


def assemble_features_job(spark, tables_dir):
    """Feature arrays for every typed record, complete or not, with encoders fitted on training rows."""
    records, encoders = _records_and_encoders(spark, tables_dir)
    return ml.assemble_features(encoders, records)


def random_forest_fit_job(spark, tables_dir):
    train, _ = labelled_split(spark, tables_dir)
    model = ml.fit_forest(train)
    summary = ml.model_summary(model)
    schema = T.StructType([
        T.StructField("num_trees", T.IntegerType(), False),
        T.StructField("max_depth", T.IntegerType(), False),
        T.StructField("num_features", T.IntegerType(), False),
        T.StructField("num_classes", T.IntegerType(), False),
    ])
    row = spark.createDataFrame([(summary["num_trees"], summary["max_depth"], summary["num_features"],
                                  summary["num_classes"])], schema)
    return row.withColumn("training_rows", F.lit(train.count()).cast("bigint"))


def score_batch_job(spark, tables_dir):
    """Score every typed record with the forest fitted on the training part."""
    train, _ = labelled_split(spark, tables_dir)
    model = ml.fit_forest(train)
    records = csv.normalize_records(upload_lines(spark, tables_dir)).drop("complete")
    scored = ml.score_batch(model, records, keep=["line_id"])
    return scored.select("line_id", "probability", "prediction", "prediction_label", "complete")


def logistic_regression_fit_job(spark, tables_dir):
    train, test = labelled_split(spark, tables_dir)
    model = ml.fit_logistic(train)
    scored = ml.score_batch(model, test, keep=["line_id"])
    prediction = F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.select("line_id", "probability", prediction.alias("prediction"))


def model_save_and_load_job(spark, tables_dir, path: str | None = None):
    """Fit, score the test part, save over any old model twice, load it back and score again."""
    path = path or os.path.join(new_run_dir(spark, "model"), "forest")
    train, test = labelled_split(spark, tables_dir)
    model = ml.fit_forest(train)
    save_model(model, path)
    save_model(model, path)
    loaded = load_model(path)
    inputs = test.select("line_id", *HEART.names)
    before = ml.score_batch(model, inputs, keep=["line_id", *HEART.names]).select(
        "line_id", *HEART.names, F.col("probability").alias("probability_before"))
    after = ml.score_batch(loaded, before, keep=["line_id", "probability_before"])
    return after.select("line_id", "probability_before", F.col("probability").alias("probability_after"))


def train_and_evaluate(lines: DataFrame, out_dir: str, params: ml.ForestParams = ml.ForestParams()) -> dict:
    """The training job: validate, split, fit, evaluate on the test part, save model and metrics.

    Returns the model and metrics paths.
    """
    train, test = ml.train_test_split(stored_records(lines))
    return fit_and_evaluate(train, test, out_dir, params)


def fit_and_evaluate(train: DataFrame, test: DataFrame, out_dir: str, params: ml.ForestParams = ml.ForestParams()) -> dict:
    """The training job from the split on."""
    model = ml.fit_forest(train, params=params)
    model_path = save_model(model, os.path.join(out_dir, "model"))
    scored = ml.score_batch(model, test, keep=["line_id", HEART.label]).persist()
    try:
        metrics = ev.metrics_document(scored, HEART.label, "prediction", "probability")
        metrics_path = metrics_sink(metrics, os.path.join(out_dir, "metrics.json"))
    finally:
        scored.unpersist()
    return {"model": model_path, "metrics": metrics_path}


def train_and_evaluate_forest_job(spark, tables_dir, out_dir: str | None = None):
    from riskframe.plans.store_reports import METRICS_SCHEMA

    out_dir = out_dir or new_run_dir(spark, "training")
    paths = train_and_evaluate(upload_lines(spark, tables_dir), out_dir)
    return spark.read.schema(METRICS_SCHEMA).json(paths["metrics"])
