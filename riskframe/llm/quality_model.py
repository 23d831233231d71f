"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class has a mean and a covariance over log- or root-transformed text
statistics, the covariance shrunk towards a sphere. Spark sums the moments of
the labelled rows; the Cholesky factors of both covariances are inverted once
and enter the score as constants, so scoring is plain column arithmetic. The
score is the probability of class 1 from the difference of the two Gaussian
log densities.

Null and empty texts have zero statistics and a score like any other row.
Without labelled rows of both classes every score is the share of class 1
(one half when there are no labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.statistics import ratios, with_statistics
from riskframe.llm.tables import documents, labelled_fold, stage
from riskframe.session import read_table

SHRINKAGE = 0.05
FOLDS = 5
HELD_OUT = 0
THRESHOLD = 0.3


def transformed(stats: Column) -> dict[str, Column]:
    """Statistics on scales where clean text is roughly normal."""
    r = ratios(stats)
    return {
        "words": F.log1p(r["words"]),
        "chars_per_word": F.log1p(r["chars_per_word"]),
        "symbols": F.sqrt(r["symbols_per_word"]),
        "upper": F.sqrt(r["upper_share"]),
        "marks": F.sqrt(r["marks_per_word"]),
        "distinct": F.log(F.greatest(r["distinct_share"] * F.sqrt(F.greatest(r["words"], F.lit(1.0))), F.lit(1e-3))),
        "repeats": F.sqrt(r["repeat_share"]),
    }


@dataclass
class ClassDensity:
    """A Gaussian log density with its inverse Cholesky factor at hand."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def fit(cls, mean: np.ndarray, covariance: np.ndarray, weight: float, shrinkage: float) -> ClassDensity:
        d = len(mean)
        sphere = np.eye(d) * (np.trace(covariance) / d + 1e-6)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * sphere)
        return cls(mean, np.linalg.inv(factor), float(np.log(weight) - np.log(np.diag(factor)).sum()))

    def log_density(self, features: list[Column]) -> Column:
        centred = [x - float(m) for x, m in zip(features, self.mean)]
        distance = F.lit(0.0)
        for row in range(len(centred)):
            part = sum(centred[k] * float(self.inverse_factor[row, k]) for k in range(row + 1))
            distance = distance + part * part
        return F.lit(self.log_weight) - distance / 2


def class_densities(labelled: DataFrame, names: list[str], shrinkage: float = SHRINKAGE) -> dict[int, ClassDensity]:
    """Fit both classes from rows with a 0/1 ``label``; a class without rows is absent."""
    d = len(names)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    moments = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(name) for name in names],
        *[F.covar_pop(names[i], names[j]) for i, j in pairs]).collect()
    total = sum(row["n"] for row in moments)
    found = {}
    for row in moments:
        covariance = np.zeros((d, d))
        for (i, j), value in zip(pairs, row[2 + d:]):
            covariance[i, j] = covariance[j, i] = value
        found[int(row["label"])] = ClassDensity.fit(np.array(row[2:2 + d]), covariance, row["n"] / total, shrinkage)
    return found


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   folds: int = FOLDS, held_out: int = HELD_OUT, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: id, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has the id and ``quality``; rows of the held-out fold are not learned from.
    """
    stats = stage(with_statistics(docs.select(id_col, text_col), text_col).select(id_col, "stats"), "statistics")
    features = transformed(F.col("stats"))
    out = labelled_fold(F.col(id_col), folds, held_out)
    rows = stats.select(id_col, out.alias("held_out"), *[c.alias(n) for n, c in features.items()])
    known = labels.filter("quality IS NOT NULL").select(id_col, F.col("quality").cast("int").alias("label"))
    classes = class_densities(rows.filter(~F.col("held_out")).join(known, id_col), list(features))
    if len(classes) == 2:
        columns = [F.col(n) for n in features]
        score = 1 / (1 + F.exp(F.least(classes[0].log_density(columns) - classes[1].log_density(columns), F.lit(500.0))))
    else:
        score = F.lit(float(next(iter(classes), 0.5)))
    return rows.select(id_col, "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
