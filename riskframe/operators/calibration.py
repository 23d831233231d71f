"""Turning model scores into observed risks."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated_scores(docs: DataFrame, label: str = "heart_disease", score: str = "probability", prediction: str = "prediction") -> DataFrame:
    """Per distinct score: ``records``, the share ``observed`` with class 1, and the ``calibrated`` risk.

    The calibrated risk never falls as the score rises and has the least sum of
    squared differences from the labels (isotonic regression). It is fitted on
    one row per distinct score, weighted by its records. Rows without a 0/1
    label, a score or a model's prediction don't count.
    """
    number = lambda c: F.col(c).isNotNull() & ~F.isnan(F.col(c))
    scored = docs.filter(F.col(label).isin(0, 1) & number(score) & number(prediction))
    observed = scored.groupBy((F.col(score) + F.lit(0.0)).alias(score)).agg(
        F.count(F.lit(1)).alias("records"), F.avg(F.col(label).cast("double")).alias("observed"))
    if observed.isEmpty():
        return observed.withColumn("calibrated", F.col("observed"))
    model = IsotonicRegression(featuresCol=score, labelCol="observed", weightCol="weight", predictionCol="calibrated").fit(
        observed.withColumn("weight", F.col("records").cast("double")))
    return model.transform(observed).select(score, "records", "observed", "calibrated")
