"""Whole-table jobs checked against plain-Python computations over the same tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import  timezone

import numpy as np
import pyarrow.parquet as pq
import pytest
from riskframe.plans import store_reports
from riskframe.plans.streams import stream_alerts_over_time_job
from tests.conftest import data_root
from tests.test_store import _pair_auc


def _distinct_messages(path):
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _utc(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _store_rows(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "prediction_docs.parquet")).to_pylist()


def _half_up(x, d):
    return None if x is None else math.floor(x * 10 ** d + 0.5) / 10 ** d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_evaluation(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    by_day = defaultdict(list)
    for r in _store_rows(tables_dir):
        by_day[_utc(r["timestamp"]).date()].append(r)
    got = {r["day"]: r for r in store_reports.evaluate_stored_predictions_job(spark, tables_dir).collect()}
    assert set(got) == set(by_day)
    for day, rows in by_day.items():
        y = [r["heart_disease"] for r in rows]
        p = [r["prediction"] for r in rows]
        tp_ = sum(1 for a, b in zip(y, p) if a == 1 and b == 1)
        tn_ = sum(1 for a, b in zip(y, p) if a == 0 and b == 0)
        fp_ = sum(1 for a, b in zip(y, p) if a == 0 and b == 1)
        fn_ = sum(1 for a, b in zip(y, p) if a == 1 and b == 0)
        g = got[day]
        assert (g["rows"], g["tp"], g["tn"], g["fp"], g["fn"]) == (len(rows), tp_, tn_, fp_, fn_)
        assert g["accuracy"] == _half_up((tp_ + tn_) / len(rows), 4)
        auc = _pair_auc([(r["heart_disease"], r["probability"]) for r in rows
                         if r["heart_disease"] in (0, 1) and r["probability"] is not None])
        assert g["auc"] == _half_up(auc, 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlations_match_numpy(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    rows = _store_rows(tables_dir)
    cols = {
        "age": [r["age"] for r in rows],
        "cholesterol": [r["cholesterol"] for r in rows],
        "max_hr": [r["max_hr"] for r in rows],
        "risk": [1.0 if r["prediction_label"] == "riesgo" else 0.0 for r in rows],
    }
    got = {(r["a"], r["b"]): (r["n"], r["r"]) for r in store_reports.risk_correlations_job(spark, tables_dir).collect()}
    for a in cols:
        for b in cols:
            pairs = [(x, y) for x, y in zip(cols[a], cols[b]) if x is not None and y is not None]
            n, r = got[(a, b)]
            assert n == len(pairs)
            xs = np.array([x for x, _ in pairs], dtype=float)
            ys = np.array([y for _, y in pairs], dtype=float)
            if len(pairs) < 2 or xs.std() == 0 or ys.std() == 0:
                assert r is None
            else:
                expected = 1.0 if a == b else float(np.corrcoef(xs, ys)[0, 1])
                assert r == pytest.approx(expected, abs=1e-9)
