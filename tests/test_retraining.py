"""Drift, retraining, classifier choice, backfill and explanation, against plain-Python versions."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskframe.operators import drift
from riskframe.operators import models as ml
from riskframe.operators import text as tx
from riskframe.spec import HEART

FAST = ml.ForestParams(num_trees=5, max_depth=4)


# Records made up for the test.
def _record(age, sex, oldpeak):
    return (age, sex, "ASY", 130, 200, 0, "Normal", 150, "N", oldpeak, "Up", 1)


def test_drift_is_half_the_summed_difference_of_shares(spark):
    reference = [_record(50, "M", 0.0), _record(50, "F", 1.0), _record(60, "", 1.0), _record(None, None, 2.0)]
    days = {date(2024, 1, 1): [_record(50, "M", -0.0), _record(None, None, 3.0), _record(70, "M", None)],
            date(2024, 1, 2): reference}
    incoming = spark.createDataFrame([(day, *r) for day, rows in days.items() for r in rows], "day date, " + HEART.ddl)
    known = drift.value_counts(spark.createDataFrame(reference, HEART.ddl), F.lit(None).cast("date"))
    found = {(r["day"], r["field"]): r for r in drift.input_drift(
        drift.value_counts(incoming, F.col("day")), known).collect()}
    names = [n for n in HEART.names if n != HEART.label]
    assert set(found) == {(day, n) for day in days for n in names}
    for (day, name), row in found.items():
        at = HEART.names.index(name)
        here, there = Counter(r[at] for r in days[day]), Counter(r[at] for r in reference)
        expected = sum(abs(here[v] / len(days[day]) - there[v] / len(reference)) for v in here | there) / 2
        assert row["distance"] == pytest.approx(expected, abs=1e-12)
        assert (row["records"], row["missing"]) == (len(days[day]), here[None])
    nothing = drift.input_drift(drift.value_counts(incoming, F.col("day")), known.limit(0)).collect()
    assert len(nothing) == 2 * len(names) and all(r["distance"] is None for r in nothing)


def test_label_quality_counts_every_label(spark):
    known = spark.createDataFrame([("a",), ("b",), ("c",)], "sentimiento string")
    scored = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("d", "a")], "sentimiento string, predicted string")
    rows = {r[0]: tuple(r)[1:] for r in tx.label_quality(known, scored).collect()}
    assert rows == {"a": (2, 2, 1, 0.5, 0.5, 0.5), "b": (1, 2, 1, 0.5, 1.0, 0.6667), "c": (0, 0, 0, 0.0, 0.0, 0.0),
                    "d": (1, 0, 0, 0.0, 0.0, 0.0)}
