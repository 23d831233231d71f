"""Tabular machine learning on MLlib: split, encode, assemble, fit, score, evaluate.

The encoders and the classifier form one ``Pipeline`` so the fitted model
carries its category indexes with it and can be saved and loaded as a unit.
Feature vectors never leave the scoring step: scored rows keep only the
class-1 probability, the 0/1 prediction and the risk label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.values import risk_label
from riskframe.session import new_run_dir, written
from riskframe.spec import HEART, RecordSpec

SPLIT_SEED = 42
# Share of the md5 key space below this 4-hex-digit bound goes to training (about 80%).
TRAIN_BOUND = "cccd"
# A fit runs on one part per so many rows, and on the least number of parts at least.
FIT_PART_ROWS = 100_000
LEAST_FIT_PARTS = 16
# Fits on more rows than this read them in the order of their fields, smaller ones in the order of their key.
KEY_ORDERED_ROWS = 100_000
# Up to so many features, rows are scored as dense vectors, in which a tree finds a feature without a search.
DENSE_FEATURES = 1_000


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings of the risk model."""

    num_trees: int = 150
    max_depth: int = 8
    seed: int = 42
    impurity: str = "gini"
    max_bins: int = 32
    bootstrap: bool = True
    subsampling_rate: float = 1.0
    feature_subset_strategy: str = "auto"
    # Execution settings: memory for node statistics per pass, and whether each row's node in every tree is
    # kept between passes. Without that, every pass leads every row down all trees from their roots again.
    max_memory_mb: int = 256
    cache_node_ids: bool = True


def labelled_records(valid: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    """Valid records whose label is 0 or 1: the only rows a model is fitted on."""
    return valid.filter(F.col(spec.label).isin(0, 1))


def split_part(key: str = "line_id", seed: int = SPLIT_SEED, bound: str = TRAIN_BOUND) -> F.Column:
    """``train`` when the first four hex digits of md5('<seed>:<key>') sort below ``bound``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.when(F.substring(digest, 1, 4) < F.lit(bound), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key: str = "line_id", seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """A keyed, repeatable 80/20 split: the same row falls on the same side on every run.

    Unlike ``randomSplit`` it does not depend on partitioning.
    """
    parted = df.withColumn("part", split_part(key, seed))
    return (parted.filter(F.col("part") == "train").drop("part"),
            parted.filter(F.col("part") == "test").drop("part"))


def _idx(name: str) -> str:
    return f"{name}_idx"


def _ohe(name: str) -> str:
    return f"{name}_ohe"


def encoder_stages(spec: RecordSpec = HEART) -> list:
    """Category indexing and one-hot encoding, then the feature assembler, all unfitted.

    A field with k training values gets indexes 0..k-1 by falling count, ties
    by value, and k for null or unseen values, and k + 1 one-hot slots. Values
    are indexed with a constant prefix, because empty text is a category and
    MLlib does not name a slot by it. In the features numbers come first in
    spec order, then each field's slots; a null number becomes NaN.
    """
    cats = [f.name for f in spec.categorical_fields]
    keys = ", ".join(f"concat('=', `{c}`) AS `{c}_key`" for c in cats)
    indexes, slots = [_idx(c) for c in cats], [_ohe(c) for c in cats]
    return [
        SQLTransformer(statement=f"SELECT *, {keys} FROM __THIS__"),
        StringIndexer(inputCols=[f"{c}_key" for c in cats], outputCols=indexes, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexes, outputCols=slots, dropLast=False),
        VectorAssembler(inputCols=[f.name for f in spec.numeric_fields] + slots, outputCol="features", handleInvalid="keep"),
    ]


def fit_encoders(train: DataFrame, spec: RecordSpec = HEART) -> PipelineModel:
    """Fit the category indexes on training rows; returns the encoding stages as one model."""
    return Pipeline(stages=encoder_stages(spec)).fit(train)


def category_labels(model: PipelineModel, spec: RecordSpec = HEART) -> dict[str, list[str]]:
    """Training values per categorical field, in index order."""
    return {f.name: [value[1:] for value in values] for f, values in zip(spec.categorical_fields, model.stages[1].labelsArray)}


def index_categories(model: PipelineModel, df: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    return model.transform(df).select("line_id", *[_idx(f.name) for f in spec.categorical_fields])


def one_hot_encode(model: PipelineModel, df: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    out = model.transform(df)
    return out.select("line_id", *[vector_to_array(_ohe(f.name)).alias(_ohe(f.name)) for f in spec.categorical_fields])


def complete_numbers(spec: RecordSpec = HEART) -> F.Column:
    ok = F.lit(True)
    for f in spec.numeric_fields:
        ok = ok & F.col(f.name).isNotNull() & ~F.isnan(F.col(f.name).cast("double"))
    return ok


def complete_record(spec: RecordSpec = HEART) -> F.Column:
    """True when no record field is null and no number is NaN."""
    ok = complete_numbers(spec)
    for f in spec.fields:
        ok = ok & F.col(f.name).isNotNull()
    return ok


def assemble_features(model: PipelineModel, df: DataFrame, spec: RecordSpec = HEART) -> DataFrame:
    out = model.transform(df)
    return out.select("line_id", vector_to_array("features").alias("features"),
                      complete_numbers(spec).alias("complete"))


def forest(params: ForestParams = ForestParams(), label: str = "heart_disease") -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=params.num_trees, maxDepth=params.max_depth,
        seed=params.seed, impurity=params.impurity, maxBins=params.max_bins, bootstrap=params.bootstrap,
        subsamplingRate=params.subsampling_rate, featureSubsetStrategy=params.feature_subset_strategy,
        maxMemoryInMB=params.max_memory_mb, cacheNodeIds=params.cache_node_ids)


def fit_parts(rows: int, part_rows: int = FIT_PART_ROWS) -> int:
    """Number of parts that a fit deals ``rows`` training rows into."""
    return max(LEAST_FIT_PARTS, -(-rows // part_rows))


def alike_order(spec: RecordSpec = HEART) -> list[str]:
    """Sort columns by which rows with alike fields follow each other."""
    return [f.name for f in [*spec.categorical_fields, *spec.numeric_fields]]


def training_rows(train: DataFrame, spec: RecordSpec = HEART, key: str = "line_id", part_rows: int = FIT_PART_ROWS) -> DataFrame:
    """Labelled rows with a double label, cached for the fit's passes.

    The forest draws its samples per partition, so rows are dealt by ``key``
    into ordered parts whose number follows from the number of rows alone. The
    same rows then give the same model on any cluster, and more rows give more
    tasks. The rows are written once, so neither counting them nor a lost
    executor derives them again from their source.

    In a large fit, rows with alike fields follow each other. They meet the
    same tree nodes, whose statistics then stay in the processor's cache.
    """
    data = labelled_records(train, spec).withColumn(spec.label, F.col(spec.label).cast("double"))
    data = written(data, new_run_dir(data.sparkSession, "training-rows"))
    rows = data.count()
    alike = alike_order(spec) if rows > KEY_ORDERED_ROWS else []
    return data.repartition(fit_parts(rows, part_rows), key).sortWithinPartitions(*alike, key).persist()


def fit_classifier(train: DataFrame, classifier, spec: RecordSpec = HEART, key: str = "line_id",
                   part_rows: int = FIT_PART_ROWS) -> PipelineModel:
    data = training_rows(train, spec, key, part_rows)
    try:
        return Pipeline(stages=[*encoder_stages(spec), classifier]).fit(data)
    finally:
        data.unpersist()


def fit_forest(train: DataFrame, spec: RecordSpec = HEART, params: ForestParams = ForestParams(),
               key: str = "line_id", part_rows: int = FIT_PART_ROWS) -> PipelineModel:
    """Fit the encoders and a random forest on labelled training rows, which ``key`` tells apart."""
    return fit_classifier(train, forest(params, spec.label), spec, key, part_rows)


def fit_logistic(train: DataFrame, spec: RecordSpec = HEART, reg_param: float = 0.01,
                 max_iter: int = 100, part_rows: int = FIT_PART_ROWS) -> PipelineModel:
    """Fit the encoders and a logistic regression, the alternative classifier."""
    return fit_classifier(train, LogisticRegression(featuresCol="features", labelCol=spec.label, regParam=reg_param,
                                                    maxIter=max_iter), spec, part_rows=part_rows)


def transformed(model: PipelineModel, df: DataFrame) -> DataFrame:
    """The output of ``model.transform(df)``, computed on dense features unless there are very many."""
    features, classifier = PipelineModel(model.stages[:-1]).transform(df), model.stages[-1]
    if classifier.numFeatures <= DENSE_FEATURES:
        features = features.withColumn("features", array_to_vector(vector_to_array("features")))
    return classifier.transform(features)


def score_batch(model: PipelineModel, df: DataFrame, keep: list[str] | None = None,
                spec: RecordSpec = HEART) -> DataFrame:
    """Score records: class-1 probability, 0/1 prediction, risk label and ``complete``.

    Incomplete rows (a null field, or a NaN number) are scored, not dropped,
    with ``complete`` false. The prediction is 1.0 exactly when class 1 has
    the larger probability. No vector column is returned.

    Rows with alike fields are scored one after another, because they take the
    same ways down the trees, which then stay in the processor's cache. A
    stream cannot be sorted; its micro-batches can.
    """
    keep = list(df.columns) if keep is None else keep
    if not df.isStreaming:
        df = df.sortWithinPartitions(*alike_order(spec))
    scored = transformed(model, df.withColumn("__complete", complete_record(spec)))
    p1 = vector_to_array("probability")[1]
    p0 = vector_to_array("probability")[0]
    prediction = F.when(p1 > p0, F.lit(1.0)).otherwise(F.lit(0.0))
    out = scored.select(*keep, p1.alias("probability"), prediction.alias("prediction"),
                        F.col("__complete").alias("complete"))
    return out.withColumn("prediction_label", risk_label("prediction", spec.positive_label, spec.negative_label))


def model_summary(model: PipelineModel) -> dict:
    """Settings of the fitted forest: trees, depth, feature length and classes."""
    rf = model.stages[-1]
    return {"num_trees": int(rf.getNumTrees), "max_depth": int(rf.getOrDefault("maxDepth")),
            "num_features": int(rf.numFeatures), "num_classes": int(rf.numClasses)}


def field_importance(model: PipelineModel, spec: RecordSpec = HEART) -> dict[str, float]:
    """Each input field's share of the forest's decrease in impurity; a category's slots are added up."""
    slots = [float(share) for share in model.stages[-1].featureImportances.toArray()]
    labels = category_labels(model, spec)
    shares, at = {}, 0
    for f in [*spec.numeric_fields, *spec.categorical_fields]:
        width = len(labels[f.name]) + 1 if f.name in labels else 1
        shares[f.name] = sum(slots[at:at + width])
        at += width
    return shares


def positive_probability(df: DataFrame, vector_col: str = "probability", index: int = 1,
                         out: str = "p1") -> DataFrame:
    """Replace a class-probability vector by its element at ``index`` (class 1 by default)."""
    return df.withColumn(out, vector_to_array(vector_col)[index]).drop(vector_col)
