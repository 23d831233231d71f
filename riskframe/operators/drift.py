"""Drift: how far the values of incoming records have moved from the training data.

Both sides are reduced to one count per field and value before they are
compared, so only value-sized tables are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.spec import HEART, Field, RecordSpec


def value_text(field: Field) -> Column:
    """A field's value as text that tells null (no text) from empty text (``=``); -0.0 equals 0.0."""
    value = F.col(field.name)
    if field.kind == "double":
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def value_counts(df: DataFrame, day: Column, spec: RecordSpec = HEART) -> DataFrame:
    """Records per ``day``, input field and value, the label left out."""
    inputs = [f for f in spec.fields if f.name != spec.label]
    entries = F.array(*[F.struct(F.lit(f.name).alias("field"), value_text(f).alias("value")) for f in inputs])
    return df.select(day.alias("day"), F.explode(entries).alias("e")).groupBy("day", "e.field", "e.value").agg(
        F.count(F.lit(1)).alias("records"))


def input_drift(incoming: DataFrame, reference: DataFrame) -> DataFrame:
    """Total variation distance per day and field between two tables of :func:`value_counts`.

    It is half the summed difference of the values' shares: 0 for equal
    distributions, 1 when no value is shared, null without reference records.
    Values that the day lacks differ by their whole reference share, so they
    enter as the reference records no value of the day accounts for.
    """
    days = incoming.groupBy("day", "field").agg(
        F.sum("records").alias("day_records"), F.sum(F.when(F.col("value") == "", F.col("records")).otherwise(0)).alias("missing"))
    known = reference.select("field", "value", F.col("records").alias("known"))
    totals = reference.groupBy("field").agg(F.sum("records").alias("reference_records"))
    matched = (incoming.join(known, ["field", "value"], "left")
               .join(days, ["day", "field"]).join(totals, "field", "left"))
    seen = F.coalesce("known", F.lit(0))
    gap = F.abs(F.col("records") / F.col("day_records") - seen / F.col("reference_records"))
    summed = matched.groupBy("day", "field", "day_records", "missing", "reference_records").agg(
        F.sum(gap).alias("gap"), F.sum(seen).alias("seen"))
    absent = (F.col("reference_records") - F.col("seen")) / F.col("reference_records")
    return summed.select("day", "field", F.col("day_records").alias("records"), "missing",
                         ((F.col("gap") + absent) / 2).alias("distance"))
