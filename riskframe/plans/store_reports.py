"""Report and dashboard jobs over the prediction store.

Each job takes a session and the folder holding the tables, reads the
``prediction_docs`` store with its declared schema, and returns a lazy
DataFrame. Jobs with a sink write under a new run folder and return what
they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import aggregates as agg
from riskframe.operators import evaluation as ev
from riskframe.operators import store
from riskframe.operators.calibration import calibrated_scores
from riskframe.operators.cleanup import RERUN_MINUTES, rerun_copies
from riskframe.session import new_run_dir, written
from riskframe.sources.predictions import prediction_scan
from riskframe.sources.sinks import metrics_sink, write_json_lines

STORE_TABLE = "prediction_docs"


def scan_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored predictions, every column as stored."""
    return prediction_scan(spark, os.path.join(tables_dir, f"{STORE_TABLE}.parquet"))


def prediction_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_store(spark, tables_dir)


def count_records_job(spark, tables_dir):
    return agg.count_records(scan_store(spark, tables_dir))


def risk_distribution_job(spark, tables_dir):
    return agg.risk_distribution(scan_store(spark, tables_dir))


def mean_probability_job(spark, tables_dir):
    return agg.mean_probability(scan_store(spark, tables_dir))


def risk_by_group_job(spark, tables_dir):
    return agg.risk_by_group(scan_store(spark, tables_dir))


def recent_alert_means_job(spark, tables_dir, n: int = 20):
    return agg.recent_alert_means(scan_store(spark, tables_dir), n)


def last_processed_job(spark, tables_dir):
    return agg.last_processed(scan_store(spark, tables_dir))


def latest_n_job(spark, tables_dir, limit: int = 100, cap: int = 500):
    page = store.latest_n(scan_store(spark, tables_dir), limit, cap)
    return page.select("position", "record_id", "timestamp", "prediction_label")


def confusion_matrix_job(spark, tables_dir):
    return ev.confusion_matrix(scan_store(spark, tables_dir))


def classification_metrics_job(spark, tables_dir):
    return ev.classification_metrics(ev.confusion_matrix(scan_store(spark, tables_dir)))


def auc_roc_job(spark, tables_dir):
    return ev.auc_roc(scan_store(spark, tables_dir))


def approx_auc_roc_job(spark, tables_dir):
    auc = ev.approx_auc_roc(scan_store(spark, tables_dir))
    schema = T.StructType([T.StructField("auc", T.DoubleType(), True)])
    return spark.createDataFrame([(auc,)], schema)


def risk_share_job(spark, tables_dir):
    return agg.risk_share(scan_store(spark, tables_dir))


def alerts_over_time_job(spark, tables_dir, bucket: str = "1 hour"):
    return agg.alerts_over_time(scan_store(spark, tables_dir), bucket)


def risk_correlations_job(spark, tables_dir):
    return agg.risk_correlations(scan_store(spark, tables_dir))


def cohort_risk_profile_job(spark, tables_dir):
    return agg.cohort_risk_profile(scan_store(spark, tables_dir))


def replayed_record_counts_job(spark, tables_dir):
    return agg.replayed_record_counts(scan_store(spark, tables_dir))


def probability_quantiles_approx_job(spark, tables_dir):
    return agg.probability_quantiles(scan_store(spark, tables_dir))


def evaluate_stored_predictions_job(spark, tables_dir):
    return ev.evaluate_by_day(scan_store(spark, tables_dir))


def alert_threshold_table_job(spark, tables_dir):
    """What each alert threshold would have caught and missed, over records scored by a model."""
    return ev.alert_thresholds(scan_store(spark, tables_dir).filter(F.col("prediction").isNotNull()))


def metrics_by_sex_job(spark, tables_dir):
    return ev.metrics_by_group(scan_store(spark, tables_dir), "sex")


METRICS_SCHEMA = T.StructType([
    T.StructField("accuracy", T.DoubleType(), True),
    T.StructField("precision", T.DoubleType(), True),
    T.StructField("recall", T.DoubleType(), True),
    T.StructField("f1", T.DoubleType(), True),
    T.StructField("auc_roc", T.DoubleType(), True),
    T.StructField("confusion_matrix", T.StructType([
        T.StructField(c, T.LongType(), True) for c in ("tp", "tn", "fp", "fn")]), True),
    T.StructField("test_rows", T.LongType(), True),
])


def metrics_sink_job(spark, tables_dir, target: str | None = None):
    """Evaluate the stored predictions, write the metrics document, and read it back."""
    target = target or os.path.join(new_run_dir(spark, "metrics"), "metrics.json")
    metrics_sink(ev.metrics_document(scan_store(spark, tables_dir)), target)
    return spark.read.schema(METRICS_SCHEMA).json(target)


def filter_by_risk_job(spark, tables_dir, risk: str | None = "alto"):
    return store.filter_by_risk(scan_store(spark, tables_dir), risk).select("record_id", "prediction_label")


def filter_by_sex_job(spark, tables_dir, sex: str | None = "m"):
    return store.filter_by_sex(scan_store(spark, tables_dir), sex).select("record_id", "sex")


def filter_cohort_job(spark, tables_dir, sexes=("M",), age_range=(40, 60), chest_pain_types=("ASY", "NAP")):
    rows = store.filter_cohort(scan_store(spark, tables_dir), sexes, age_range, chest_pain_types)
    return rows.select("record_id", "sex", "age", "chest_pain_type", "prediction_label", "probability")


def project_predictions_job(spark, tables_dir):
    return store.project_predictions(scan_store(spark, tables_dir))


EXPORT_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType(), True),
    T.StructField("prediction_label", T.StringType(), True),
    T.StructField("probability", T.DoubleType(), True),
    T.StructField("timestamp_text", T.StringType(), True),
])


def export_rows_job(spark, tables_dir, target: str | None = None):
    """Render the store for export, write it as JSON lines, and read the written rows back."""
    target = target or new_run_dir(spark, "export")
    write_json_lines(store.export_rows(scan_store(spark, tables_dir)), target)
    return spark.read.schema(EXPORT_SCHEMA).json(target)


def risk_label_job(spark, tables_dir):
    return store.relabel(scan_store(spark, tables_dir))


def patients_report_job(spark, tables_dir, risk=None, sex=None, limit: int = 100):
    return store.patients_report(scan_store(spark, tables_dir), risk, sex, limit)


def predictions_report_job(spark, tables_dir, risk=None, sex=None, limit: int = 200):
    return store.predictions_report(scan_store(spark, tables_dir), risk, sex, limit)


def patients_report_document_job(spark, tables_dir, risk=None, sex=None, limit: int = 100):
    return store.report_document(patients_report_job(spark, tables_dir, risk, sex, limit), "pacientes")


def predictions_report_document_job(spark, tables_dir, risk=None, sex=None, limit: int = 200):
    return store.report_document(predictions_report_job(spark, tables_dir, risk, sex, limit), "predicciones")


def stats_report_job(spark, tables_dir):
    return agg.stats_report(scan_store(spark, tables_dir))


def risk_summary_report_job(spark, tables_dir, limit: int = 20):
    return agg.risk_summary_report(scan_store(spark, tables_dir), limit)


def remove_rerun_duplicates_job(spark, tables_dir, minutes: int = RERUN_MINUTES, out_dir: str | None = None):
    """Write the store anew under ``out_dir/store`` without the copies that rerun batches left, and return those copies."""
    out_dir = out_dir or new_run_dir(spark, "cleaned")
    docs = scan_store(spark, tables_dir)
    copies = written(rerun_copies(docs, minutes), os.path.join(out_dir, "copies"))
    docs.join(copies, "record_id", "left_anti").select(*docs.columns).write.parquet(os.path.join(out_dir, "store"))
    return copies


def calibrate_risk_scores_job(spark, tables_dir):
    """The true risk at each stored model score."""
    return calibrated_scores(scan_store(spark, tables_dir))
