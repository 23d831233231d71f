"""Filters, projections and newest-first pages over the prediction store.

Pages are read in two steps. The first finds the oldest time on the page from
the times alone. The second pushes it down as a filter, so full rows are read
only from files and row groups that are new enough. Both steps are top-k
queries: each task keeps its own newest rows and no full sort happens. Ties on
the processing time, which a micro-batch shares, are broken by ``record_id``
so the page is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.values import iso_timestamp_text, risk_label

# Report argument for the risk level and the label it keeps.
RISK_ARGUMENTS = {"alto": "riesgo", "bajo": "sin_riesgo"}

PROJECTED = ["record_id", "prediction_label", "probability", "timestamp", "age", "sex"]

PATIENTS_CAP = 500
PREDICTIONS_CAP = 1000
ALERTS_CAP = 100


def filter_by_risk(df: DataFrame, risk: str | None) -> DataFrame:
    """``alto`` keeps ``riesgo``, ``bajo`` keeps ``sin_riesgo``; any other argument keeps all rows."""
    label = RISK_ARGUMENTS.get(risk) if isinstance(risk, str) else None
    return df if label is None else df.filter(F.col("prediction_label") == label)


def filter_by_sex(df: DataFrame, sex: str | None) -> DataFrame:
    """Keep rows whose stored sex equals the upper-cased argument; null or empty keeps all."""
    if sex is None or sex == "":
        return df
    return df.filter(F.col("sex") == sex.upper())


def filter_cohort(df: DataFrame, sexes: Iterable[str] | None = None,
                  age_range: tuple[int, int] | None = None,
                  chest_pain_types: Iterable[str] | None = None) -> DataFrame:
    """Select a cohort by sexes, an inclusive age range and chest-pain types.

    An omitted parameter filters nothing; a null field never matches its test.
    """
    cond = F.lit(True)
    if sexes is not None:
        cond = cond & F.col("sex").isin(list(sexes))
    if age_range is not None:
        lo, hi = age_range
        cond = cond & F.col("age").between(lo, hi)
    if chest_pain_types is not None:
        cond = cond & F.col("chest_pain_type").isin(list(chest_pain_types))
    return df.filter(F.coalesce(cond, F.lit(False)))


def project_predictions(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return df.select(*(cols or PROJECTED))


def page_size(limit: int, cap: int) -> int:
    if limit is None or int(limit) < 1:
        raise ValueError("limit must be at least 1")
    return min(int(limit), int(cap))


def newest_first() -> list:
    return [F.col("timestamp").desc(), F.col("record_id").desc()]


def since_nth_newest(df: DataFrame, n: int) -> DataFrame:
    """The rows whose time is at least the n-th newest, ties included, and those without a time.

    A store with fewer rows is kept whole.
    """
    times = df.filter(F.col("timestamp").isNotNull()).select("timestamp").orderBy(F.desc("timestamp")).limit(n)
    oldest = times.agg(F.min("timestamp")).scalar()
    return df.filter(F.col("timestamp") >= oldest).unionByName(df.filter(F.col("timestamp").isNull()))


def latest_n(df: DataFrame, limit: int = 100, cap: int = 500) -> DataFrame:
    """The newest ``min(limit, cap)`` rows with their 1-based ``position``; rows without a time come last."""
    n = page_size(limit, cap)
    page = since_nth_newest(df, n).orderBy(*newest_first()).limit(n)
    return page.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))


def report_page(df: DataFrame, risk: str | None, sex: str | None, limit: int, cap: int,
                cols: list[str] | None = None) -> DataFrame:
    """A report page: filtered, newest first, with ``position`` and ``total`` (rows returned)."""
    rows = filter_by_sex(filter_by_risk(df, risk), sex)
    if cols is not None:
        rows = rows.select(*cols)
    page = latest_n(rows, limit, cap)
    return page.withColumn("total", F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint"))


def patients_report(df: DataFrame, risk: str | None = None, sex: str | None = None,
                    limit: int = 100) -> DataFrame:
    """Newest stored records in full, optionally by risk and sex; at most 500 rows."""
    page = report_page(df, risk, sex, limit, PATIENTS_CAP)
    return page.select("position", "total", *[c for c in df.columns])


def predictions_report(df: DataFrame, risk: str | None = None, sex: str | None = None,
                       limit: int = 200) -> DataFrame:
    """Newest stored predictions with few columns, filtered like the patients report; at most 1,000."""
    page = report_page(df, risk, sex, limit, PREDICTIONS_CAP, cols=PROJECTED)
    return page.select("position", "total", *PROJECTED)


def report_document(page: DataFrame, key: str) -> DataFrame:
    """A report page as one row: ``total``, and under ``key`` the list of its records, newest first.

    A page without rows gives 0 and an empty list. The page is a top-k of at
    most 1,000 rows, so the list stays small.
    """
    record = F.struct(*[c for c in page.columns if c not in ("position", "total")])
    records = F.sort_array(F.collect_list(F.struct("position", record.alias("record"))))
    return page.agg(F.count(F.lit(1)).alias("total"), F.transform(records, lambda r: r["record"]).alias(key))


def export_rows(df: DataFrame) -> DataFrame:
    """Predictions rendered for export: the id as text and the time as zone-less ISO-8601 text."""
    return df.select(
        F.col("record_id").cast("string").alias("record_id"),
        "prediction_label", "probability",
        iso_timestamp_text("timestamp").alias("timestamp_text"),
    )


def relabel(df: DataFrame, prediction: str = "prediction") -> DataFrame:
    """The risk label of a 0/1 prediction, recomputed from the prediction alone."""
    return df.select("record_id", prediction, risk_label(prediction).alias("label"))
