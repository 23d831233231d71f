"""Reports, pages, filters, metrics and chart tables over small stores built by the tests."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from riskframe.operators import aggregates as agg
from riskframe.operators import store
from riskframe.plans import store_reports
from riskframe.spec import PREDICTION_SCHEMA

T0 = datetime(2025, 3, 1, 10, 0, tzinfo=timezone.utc)


# Stored predictions made up for the test; they describe no real patient.
def _doc(i, sex="M", label="riesgo", prob=0.7, ts=T0, hd=1, pred=1.0, age=50, chol=200, max_hr=150):
    return (f"id{i:04d}", age, sex, "ASY", 130, chol, 0, "Normal", max_hr, "N", 1.0, "Up", hd,
            prob, pred, label, ts)


def _store(spark, docs):
    return spark.createDataFrame(docs, PREDICTION_SCHEMA)


def test_empty_store_reports(spark):
    empty = _store(spark, [])
    stats = agg.stats_report(empty).collect()
    assert [tuple(r) for r in stats] == [(0, {}, 0.0, {})]
    summary = agg.risk_summary_report(empty).collect()[0]
    assert summary["alertas_activas"] == 0 and summary["promedios_clinicos"] == {}
    assert summary["ultimo_procesado"] is None and summary["pacientes_alto_riesgo"] == []
    assert agg.mean_probability(empty).first()[0] == 0.0
    assert agg.last_processed(empty).first()[0] is None
    assert agg.count_records(empty).first()[0] == 0
    assert agg.recent_alert_means(empty).first()["alerts"] == 0


def test_pages_of_short_stores_and_rows_without_a_time(spark):
    docs = [_doc(i, ts=None if i % 3 == 0 else T0 + timedelta(hours=i // 2)) for i in range(12)]
    newest = sorted(docs, key=lambda d: (d[-1] is not None, d[-1] or T0, d[0]), reverse=True)
    for n in (1, 5, 8, 9, 10, 100):
        page = store.latest_n(_store(spark, docs), n).orderBy("position").collect()
        assert [r["record_id"] for r in page] == [d[0] for d in newest[:n]]


def test_stats_report_groups_and_mean(spark):
    docs = [_doc(1, "M", "riesgo", 0.9), _doc(2, "f", "sin_riesgo", None), _doc(3, "", "riesgo", -1.0),
            _doc(4, None, "sin_riesgo", 0.2), _doc(5, "F", "riesgo", 0.5)]
    r = agg.stats_report(_store(spark, docs)).first()
    assert r["total_pacientes"] == 5
    assert r["distribucion_riesgo"] == {"riesgo": 3, "sin_riesgo": 2}
    assert r["probabilidad_promedio"] == math.floor((0.9 - 1.0 + 0.2 + 0.5) / 4 * 1e4 + 0.5) / 1e4
    assert r["distribucion_por_sexo"] == {"M": {"riesgo": 1}, "f": {"sin_riesgo": 1}, "F": {"riesgo": 1}}


def test_pages_break_ties_by_id_and_clamp(spark):
    docs = [_doc(i, ts=T0 + timedelta(hours=i // 10)) for i in range(30)]
    df = _store(spark, docs)
    page = store.latest_n(df, 5).orderBy("position").collect()
    assert [r["record_id"] for r in page] == ["id0029", "id0028", "id0027", "id0026", "id0025"]
    assert [r["position"] for r in page] == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        store.latest_n(df, 0)
    big = [_doc(i) for i in range(1200)]
    big_df = _store(spark, big)
    assert store.patients_report(big_df, limit=9999).count() == 500
    assert store.predictions_report(big_df, limit=9999).count() == 1000
    assert agg.recent_alert_means(big_df, 9999).first()["alerts"] == 100
    rep = store.patients_report(df, limit=3).collect()
    assert {r["total"] for r in rep} == {3}


def test_risk_and_sex_arguments(spark):
    docs = [_doc(1, "M", "riesgo"), _doc(2, "f", "sin_riesgo"), _doc(3, "F", "riesgo"), _doc(4, None, "riesgo")]
    df = _store(spark, docs)
    assert store.filter_by_risk(df, "ALTO").count() == 4
    assert store.filter_by_risk(df, None).count() == 4
    assert store.filter_by_risk(df, "bajo").count() == 1
    assert [r["record_id"] for r in store.filter_by_sex(df, "m").collect()] == ["id0001"]
    assert [r["record_id"] for r in store.filter_by_sex(df, "f").collect()] == ["id0003"]
    assert store.filter_by_sex(df, "").count() == 4
    rep = store.patients_report(df, risk="alto", sex="f").collect()
    assert [r["record_id"] for r in rep] == ["id0003"]
    cohort = store.filter_cohort(df, ["M"], (40, 60), ["ASY", "NAP"]).collect()
    assert [r["record_id"] for r in cohort] == ["id0001"]


def test_newest_non_alert_sets_last_processed_only(spark):
    docs = [_doc(1, label="riesgo", age=40), _doc(2, label="sin_riesgo", ts=T0 + timedelta(hours=1), age=90)]
    df = _store(spark, docs)
    assert agg.last_processed(df).first()[0] == datetime(2025, 3, 1, 11, 0)
    means = agg.recent_alert_means(df).first()
    assert means["alerts"] == 1 and means["age"] == 40.0


def test_export_text(spark):
    docs = [_doc(1, ts=datetime(2025, 3, 2, tzinfo=timezone.utc)),
            _doc(2, ts=datetime(2025, 3, 1, 1, 0, 31, 481857, tzinfo=timezone.utc)),
            _doc(3, ts=datetime(2025, 3, 1, 1, 0, 31, 5, tzinfo=timezone.utc))]
    got = {r["record_id"]: r["timestamp_text"] for r in store.export_rows(_store(spark, docs)).collect()}
    assert got == {"id0001": "2025-03-02T00:00:00", "id0002": "2025-03-01T01:00:31.481857",
                   "id0003": "2025-03-01T01:00:31.000005"}


def _pair_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return credit / (len(pos) * len(neg))


def test_correlations_guard_constant_columns(spark):
    docs = [_doc(i, age=40 + i, chol=200, max_hr=100 + 3 * i, label="riesgo" if i % 2 else "sin_riesgo")
            for i in range(10)]
    docs.append(_doc(99, age=None, chol=None, max_hr=None))
    got = {(r["a"], r["b"]): (r["n"], r["r"]) for r in agg.risk_correlations(_store(spark, docs)).collect()}
    assert len(got) == 16
    assert got[("cholesterol", "age")][1] is None and got[("cholesterol", "cholesterol")][1] is None
    assert got[("age", "max_hr")][1] == pytest.approx(1.0)
    assert got[("age", "age")] == (10, 1.0)
    assert got[("age", "risk")] == got[("risk", "age")]
    assert got[("risk", "risk")][0] == 11


def test_alerts_over_time_buckets(spark):
    docs = [_doc(1, ts=datetime(2025, 3, 1, 10, 0, tzinfo=timezone.utc)),
            _doc(2, ts=datetime(2025, 3, 1, 10, 59, 59, tzinfo=timezone.utc), prob=None),
            _doc(3, ts=datetime(2025, 3, 1, 11, 0, tzinfo=timezone.utc), label="sin_riesgo", prob=-1.0)]
    got = sorted(tuple(r) for r in agg.alerts_over_time(_store(spark, docs)).collect())
    assert got == [(datetime(2025, 3, 1, 10), datetime(2025, 3, 1, 11), "riesgo", 2, 0.7),
                   (datetime(2025, 3, 1, 11), datetime(2025, 3, 1, 12), "sin_riesgo", 1, -1.0)]


def test_replayed_counts_sum_to_rows(spark, sf001):
    from riskframe.plans.store_reports import scan_store

    df = scan_store(spark, sf001)
    hist = agg.replayed_record_counts(df)
    assert hist.agg(F.sum("rows")).first()[0] == df.count()


def test_quantiles_are_close_in_rank(spark, sf001):
    from riskframe.plans.store_reports import scan_store

    df = scan_store(spark, sf001)
    values = {}
    for r in df.filter(F.col("probability").isNotNull()).select("prediction_label", "probability").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in agg.probability_quantiles(df).collect():
        vs = sorted(values[r["prediction_label"]])
        n = len(vs)
        assert r["n"] == n
        for p, name in [(0.1, "q10"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            q = r[name]
            assert q in vs
            lo = sum(1 for v in vs if v < q)
            hi = sum(1 for v in vs if v <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_report_documents_hold_the_page_in_order(spark, odd):
    for job, document, key in (
            (store_reports.patients_report_job, store_reports.patients_report_document_job, "pacientes"),
            (store_reports.predictions_report_job, store_reports.predictions_report_document_job, "predicciones")):
        page = [r.asDict() for r in job(spark, odd, "alto", limit=7).orderBy("position").collect()]
        [row] = document(spark, odd, "alto", limit=7).collect()
        assert row["total"] == len(page) == 7
        assert [r.asDict() for r in row[key]] == [{k: v for k, v in r.items() if k not in ("position", "total")} for r in page]
    [empty] = store_reports.patients_report_document_job(spark, odd, sex="nobody").collect()
    assert (empty["total"], empty["pacientes"]) == (0, [])
