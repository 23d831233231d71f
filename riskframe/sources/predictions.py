"""The prediction store: scored records that the reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.spec import PREDICTION_SCHEMA


def prediction_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read stored predictions with one declared schema; nothing is filtered or repaired."""
    return spark.read.format(fmt).schema(PREDICTION_SCHEMA).load(path)
