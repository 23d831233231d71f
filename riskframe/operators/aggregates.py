"""Aggregates over the prediction store: counts, means, distributions and chart tables.

Every aggregate plans as a partial aggregate per task, a shuffle of the
partial rows on the grouping keys, and a final aggregate, so a hot group is
combined map-side before it moves. Results that need a whole-table total
(shares) divide by a scalar subquery instead of joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.values import round_half_up
from riskframe.operators.store import ALERTS_CAP, filter_by_risk, latest_n
from riskframe.spec import ALERT_MEAN_FIELDS, HEART, RecordSpec


def count_records(df: DataFrame) -> DataFrame:
    """All rows, null-keyed and repeated ones included."""
    return df.agg(F.count(F.lit(1)).alias("records"))


def risk_distribution(df: DataFrame, label: str = "prediction_label") -> DataFrame:
    """Rows per non-null label; labels with no rows are absent."""
    return (df.filter(F.col(label).isNotNull()).groupBy(label)
            .agg(F.count(F.lit(1)).alias("records")))


def mean_probability(df: DataFrame, col: str = "probability", digits: int = 4) -> DataFrame:
    """Mean of non-null values, rounded half up; 0.0 when there are none."""
    return df.agg(F.coalesce(round_half_up(F.avg(col), digits), F.lit(0.0)).alias("mean_probability"))


def risk_by_group(df: DataFrame, group: str = "sex", label: str = "prediction_label") -> DataFrame:
    """Rows per (group, label), leaving out rows where either is null or empty text."""
    keep = (F.col(group).isNotNull() & (F.col(group) != "")
            & F.col(label).isNotNull() & (F.col(label) != ""))
    return df.filter(keep).groupBy(group, label).agg(F.count(F.lit(1)).alias("records"))


def recent_alert_means(df: DataFrame, n: int = 20, cols: list[str] | None = None,
                       cap: int = ALERTS_CAP) -> DataFrame:
    """Count the newest ``min(n, cap)`` risk rows and average clinical fields over those rows only."""
    cols = cols or ALERT_MEAN_FIELDS
    alerts = latest_n(filter_by_risk(df, "alto"), n, cap)
    return alerts.agg(
        F.count(F.lit(1)).alias("alerts"),
        *[round_half_up(F.avg(c), 2).alias(c) for c in cols],
    )


def last_processed(df: DataFrame) -> DataFrame:
    """The newest processing time of any label; null for an empty store."""
    return df.agg(F.max("timestamp").alias("last_processed"))


def risk_share(df: DataFrame, label: str = "prediction_label") -> DataFrame:
    """Each label's rows and share of all labelled rows (the donut chart)."""
    counts = risk_distribution(df, label)
    total = F.sum("records").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("records") / total).cast("double"))


def alerts_over_time(df: DataFrame, bucket: str = "1 hour", label: str = "prediction_label") -> DataFrame:
    """Rows and mean probability per processing-time bucket and label (the timeline chart).

    Buckets are ``[start, start + bucket)`` aligned to the epoch.
    """
    grouped = df.groupBy(F.window("timestamp", bucket).alias("w"), label).agg(
        F.count(F.lit(1)).alias("records"), F.avg("probability").alias("mean_probability"))
    return grouped.select(
        F.col("w.start").alias("bucket_start"), F.col("w.end").alias("bucket_end"),
        label, "records", "mean_probability")


def _risk_flag(label: str = "prediction_label", positive: str = "riesgo"):
    return F.when(F.col(label) == positive, F.lit(1.0)).otherwise(F.lit(0.0))


def risk_correlations(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Population Pearson correlation of every ordered pair of variables (the correlation chart).

    The variables are ``age``, ``cholesterol``, ``max_hr`` and the 0/1 risk
    flag by default. Each pair uses the rows where both are non-null; ``r`` is
    null when either is constant there or fewer than two rows remain. One
    aggregate pass computes all pairs.
    """
    cols = cols or ["age", "cholesterol", "max_hr"]
    names = list(cols) + ["risk"]
    values = {c: F.col(c).cast("double") for c in cols}
    values["risk"] = _risk_flag()
    data = df.select(*[values[n].alias(n) for n in names])
    aggs = []
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        key = f"{a}__{b}"
        aggs.append(F.count_if(both).alias(f"n__{key}"))
        cov = F.covar_pop(xa, xb)
        denom = F.stddev_pop(xa) * F.stddev_pop(xb)
        r = F.try_divide(cov, F.when(denom > 0, denom))
        r = F.when(F.count_if(both) >= 2, r)
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        else:
            r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        aggs.append(r.alias(f"r__{key}"))
    row = data.agg(*aggs)
    entries = []
    for a, b in pairs:
        key = f"{a}__{b}"
        entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                F.col(f"n__{key}").cast("bigint").alias("n"), F.col(f"r__{key}").alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"),
                                    F.col(f"n__{key}").cast("bigint").alias("n"), F.col(f"r__{key}").alias("r")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def cohort_risk_profile(df: DataFrame) -> DataFrame:
    """Risk counts, rate and mean probability per sex, ten-year age band and chest-pain type."""
    rows = df.filter(F.col("sex").isNotNull() & F.col("age").isNotNull()
                     & F.col("chest_pain_type").isNotNull())
    band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    grouped = rows.groupBy("sex", band, "chest_pain_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("prediction_label") == "riesgo").alias("at_risk"),
        F.avg("probability").alias("mean_probability"),
    )
    return grouped.select("sex", "age_band", "chest_pain_type", "records", "at_risk",
                          (F.col("at_risk") / F.col("records")).cast("double").alias("risk_rate"),
                          "mean_probability")


def replayed_record_counts(df: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """Histogram of how many times the same scored content was stored.

    Groups are the record fields plus probability and label, nulls equal to
    nulls. Both levels aggregate partially before their shuffle, so one
    content repeated very many times is combined map-side.
    """
    keys = spec.names + ["probability", "prediction_label"]
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    hist = groups.groupBy("copies").agg(F.count(F.lit(1)).alias("groups"))
    return hist.select("copies", "groups", (F.col("copies") * F.col("groups")).alias("rows"))


def probability_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of probability per label, from mergeable sketches.

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    rows = df.filter(F.col("probability").isNotNull())
    grouped = rows.groupBy("prediction_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("probability", probs, accuracy).alias("q"))
    names = ["q10", "q25", "q50", "q75", "q90"]
    return grouped.select("prediction_label", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def stats_report(df: DataFrame) -> DataFrame:
    """The statistics report as one row.

    ``total_pacientes`` counts every row, ``distribucion_riesgo`` maps label to
    rows (null label left out), ``probabilidad_promedio`` is the mean of
    non-null probability to 4 decimals (0.0 when none), and
    ``distribucion_por_sexo`` maps sex to a map of label to rows, leaving out
    null or empty sex or label.

    One scan: a grouped aggregate by (sex, label) with partial aggregation,
    then one global aggregate over those few grouped rows (sexes times
    labels) that builds both maps and recombines the mean from sums and
    counts.
    """
    g = df.groupBy("sex", "prediction_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("probability").alias("p_sum"),
        F.count("probability").alias("p_n"),
    )
    rows = g.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.sum("p_sum").alias("p_sum"),
        F.sum("p_n").alias("p_n"),
        F.collect_list(F.struct("sex", "prediction_label", "n")).alias("rows"),
    )
    groups = F.col("rows")
    labelled = F.filter(groups, lambda r: r["prediction_label"].isNotNull())
    labels = F.array_distinct(F.transform(labelled, lambda r: r["prediction_label"]))

    def label_total(items, lab):
        return F.aggregate(F.filter(items, lambda r: r["prediction_label"] == lab), F.lit(0).cast("bigint"),
                           lambda acc, r: acc + r["n"])

    label_map = F.map_from_arrays(labels, F.transform(labels, lambda lab: label_total(labelled, lab)))
    kept = F.filter(groups, lambda r: r["sex"].isNotNull() & (r["sex"] != "")
                    & r["prediction_label"].isNotNull() & (r["prediction_label"] != ""))
    sexes = F.array_distinct(F.transform(kept, lambda r: r["sex"]))
    inner = F.transform(sexes, lambda sx: F.map_from_entries(F.transform(
        F.filter(kept, lambda r: r["sex"] == sx),
        lambda r: F.struct(r["prediction_label"].alias("k"), r["n"].alias("v")))))
    sex_map = F.map_from_arrays(sexes, inner)
    mean = F.coalesce(round_half_up(F.try_divide(F.col("p_sum"), F.col("p_n")), 4), F.lit(0.0))
    return rows.select(
        F.col("total").alias("total_pacientes"),
        label_map.alias("distribucion_riesgo"),
        mean.alias("probabilidad_promedio"),
        sex_map.alias("distribucion_por_sexo"),
    )


def risk_summary_report(df: DataFrame, limit: int = 20) -> DataFrame:
    """The risk summary report as one row.

    ``alertas_activas`` counts the newest ``min(limit, 100)`` risk rows,
    ``promedios_clinicos`` maps each clinical field to its mean over those rows
    (empty when there are none), ``ultimo_procesado`` is the newest time of any
    label, and ``pacientes_alto_riesgo`` lists those rows newest first. The
    page is a top-k; one aggregate over its at most 100 rows gives the count,
    means and list.
    """
    alerts = latest_n(filter_by_risk(df, "alto"), limit, ALERTS_CAP)
    ordered = ["position"] + [c for c in alerts.columns if c != "position"]
    page = alerts.agg(
        F.count(F.lit(1)).alias("alerts"),
        *[round_half_up(F.avg(c), 2).alias(c) for c in ALERT_MEAN_FIELDS],
        F.transform(F.sort_array(F.collect_list(F.struct(*ordered))),
                    lambda r: r.dropFields("position")).alias("rows"),
    )
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in ALERT_MEAN_FIELDS])
    mean_map = F.when(F.col("alerts") > 0, F.map_from_entries(entries)).otherwise(
        F.create_map().cast("map<string,double>"))
    newest = df.agg(F.max("timestamp")).scalar()
    return page.select(
        F.col("alerts").alias("alertas_activas"),
        mean_map.alias("promedios_clinicos"),
        newest.alias("ultimo_procesado"),
        F.col("rows").alias("pacientes_alto_riesgo"),
    )
