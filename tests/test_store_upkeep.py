"""Clean-up of rerun batches and calibrated scores against plain Python."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from riskframe.operators.calibration import calibrated_scores
from riskframe.operators.cleanup import rerun_copies
from riskframe.plans import store_reports
from riskframe.spec import PREDICTION_SCHEMA

T0 = datetime(2025, 3, 1, 10, 0, tzinfo=timezone.utc)


def _docs(count: int) -> list[tuple]:
    """Stored predictions made up for the test: few contents, close times, nulls and signed zeros."""
    rng = random.Random(9)
    rows = []
    for i in range(count):
        age, prob = rng.choice([50, 60, None]), rng.choice([0.0, -0.0, 0.25, 0.5, None])
        fields = (age, "M", "ASY", 130, 200, 0, "Normal", 150, "N", 1.0, "Up", rng.choice([0, 1]))
        fields = (None,) * 12 if rng.random() < 0.1 else fields
        rows.append((f"id{i:04d}", *fields, prob, 1.0, "riesgo", T0 + timedelta(minutes=rng.choice([0, 4, 14, 15, 40, 50, 51]))))
    return rows


def test_rerun_copies_equal_comparing_all_pairs(spark, tmp_path):
    docs = _docs(150)
    expected = {}
    for a in docs:
        times = [b[-1] for b in docs if b[1:-1] == a[1:-1] and timedelta(0) < a[-1] - b[-1] <= timedelta(minutes=10)]
        if times and any(v is not None for v in a[1:13]):
            expected[a[0]] = max(times)
    store = spark.createDataFrame(docs, PREDICTION_SCHEMA)
    found = {r["record_id"]: r["earlier"].astimezone(timezone.utc) for r in rerun_copies(store).collect()}
    assert found == expected and expected
    store.write.parquet(str(tmp_path / "prediction_docs.parquet"))
    assert store_reports.remove_rerun_duplicates_job(spark, str(tmp_path), out_dir=str(tmp_path / "out")).count() == len(expected)
    cleaned = spark.read.parquet(str(tmp_path / "out" / "store"))
    assert cleaned.columns == store.columns and {r["record_id"] for r in cleaned.collect()} == {d[0] for d in docs} - expected.keys()
    assert rerun_copies(cleaned).isEmpty()


def plain_isotonic(points: list[tuple[float, int]]) -> list[float]:
    """Neighbours that fall are merged until none does."""
    pools = []
    for mean, weight in points:
        pools.append([mean, weight, 1])
        while len(pools) > 1 and pools[-2][0] > pools[-1][0]:
            (a, n, i), (b, m, k) = pools[-2:]
            pools[-2:] = [[(a * n + b * m) / (n + m), n + m, i + k]]
    return [mean for mean, _, size in pools for _ in range(size)]


def test_calibration_equals_pooling_neighbours(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 60) / 60, float(rng.random() > 0.4), None) for _ in range(800)]
    rows = [(p, 1.0, int(rng.random() < p ** 2)) for p, _, _ in rows] + [(0.5, None, 1), (None, 1.0, 1), (math.nan, 1.0, 1), (0.5, 1.0, -1), (0.5, 1.0, None)]
    found = calibrated_scores(spark.createDataFrame(rows, "probability double, prediction double, heart_disease int")).orderBy("probability").collect()
    assert sum(r["records"] for r in found) == 800
    assert [r["calibrated"] for r in found] == pytest.approx(plain_isotonic([(r["observed"], r["records"]) for r in found]))
    assert calibrated_scores(spark.createDataFrame([], "probability double, prediction double, heart_disease int")).isEmpty()
