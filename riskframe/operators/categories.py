"""Category numbers as a table: counted, numbered and joined by Spark, however many values a field has.

The fitted pipelines of :mod:`riskframe.operators.models` hold their
categories in memory, which suits fields with few values. These operators give
the same numbers without passing any value through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_numbers(train: DataFrame, fields: list[str]) -> DataFrame:
    """Rows ``field``, ``value``, ``number``: from 0.0 by falling count, ties by value; nulls get none."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    counts = train.select(pairs.alias("pair")).select("pair.*").filter(F.col("value").isNotNull()).groupBy("field", "value").count()
    order = Window.partitionBy("field").orderBy(F.desc("count"), "value")
    return counts.select("field", "value", (F.row_number().over(order) - 1).cast("double").alias("number"))


def of_field(numbers: DataFrame, field: str) -> DataFrame:
    return numbers.filter(F.col("field") == field)


def number_of_categories(numbers: DataFrame, field: str) -> Column:
    return of_field(numbers, field).agg(F.count(F.lit(1))).scalar()


def index_categories(df: DataFrame, numbers: DataFrame, fields: list[str], key: str = "line_id") -> DataFrame:
    """``key`` and ``<field>_idx`` per row; a null or unseen value gets the field's number of categories."""
    rows = df.select(key, *fields)
    for field in fields:
        own = of_field(numbers, field).select(F.col("value").alias(field), F.col("number").alias(f"{field}_idx"))
        rows = rows.join(own, field, "left")
    return rows.select(key, *[F.coalesce(f"{f}_idx", number_of_categories(numbers, f).cast("double")).alias(f"{f}_idx") for f in fields])


def one_hot_encode(indexed: DataFrame, numbers: DataFrame, fields: list[str], key: str = "line_id") -> DataFrame:
    """``key`` and ``<field>_ohe`` per row: an array with 1.0 at the category's number, its last slot for unseen values."""
    def slots(field: str) -> Column:
        number, last = F.col(f"{field}_idx").cast("int"), number_of_categories(numbers, field).cast("int")
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        return F.concat(zeros(number), F.array(F.lit(1.0)), zeros(last - number)).alias(f"{field}_ohe")
    return indexed.select(key, *[slots(f) for f in fields])
