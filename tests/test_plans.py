"""Physical plans: filters reach the scan, pages are top-k, and no job runs Python per row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators.store import latest_n, since_nth_newest
from riskframe.plans import intake, store_reports, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_risk_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(store_reports.filter_by_risk_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(prediction_label), EqualTo(prediction_label,riesgo)]" in plan
    assert "ReadSchema: struct<record_id:string,prediction_label:string>" in plan


def test_pages_are_top_k(spark, sf001):
    plan = _plan(store_reports.patients_report_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1]


def scanned_rows(plan) -> dict[str, int]:
    """Rows that each file scan of a finished plan read, by the columns it read."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return scanned_rows(plan.finalPhysicalPlan())
    if "QueryStage" in plan.nodeName():
        return scanned_rows(plan.plan())
    if plan.nodeName().startswith("Scan"):
        return {plan.simpleString(1000).split("PushedFilters: ")[1]: plan.metrics().apply("numOutputRows").value()}
    found = {}
    for k in range(plan.children().size()):
        found |= scanned_rows(plan.children().apply(k))
    return found


def test_a_page_reads_full_rows_only_from_its_oldest_time_on(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("record_id"), F.timestamp_seconds(F.floor(F.col("id") / 1000)).alias("timestamp"),
                                      F.lit("riesgo").alias("prediction_label"))
    rows.repartitionByRange(20, "timestamp").write.parquet(path)
    page = since_nth_newest(store_scan := spark.read.parquet(path), 50)
    assert page.count() == 1000 and latest_n(store_scan, 50).filter("timestamp < timestamp_seconds(19)").isEmpty()
    page.collect()
    read = scanned_rows(page._jdf.queryExecution().executedPlan())
    assert sorted(read.values()) == [0, 1000] and any("GreaterThanOrEqual(timestamp" in scan for scan in read)


def test_counts_read_no_columns(spark, sf001):
    plan = _plan(store_reports.count_records_job(spark, sf001))
    assert "ReadSchema: struct<>" in plan


@pytest.mark.parametrize("job", [
    store_reports.stats_report_job, store_reports.auc_roc_job, store_reports.risk_correlations_job,
    intake.normalize_records_job, intake.rejected_row_summary_job,
     text.remove_stop_words_job,
    text.naive_bayes_fit_job,
])
def test_no_python_per_row(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
