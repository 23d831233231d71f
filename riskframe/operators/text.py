"""Sentiment classification of review texts: tokens, stop words, term weights, naive Bayes.

The classifier is an MLlib pipeline (tokenizer, stop-word remover, hashed
term frequencies, inverse document frequency, label indexer, multinomial
naive Bayes). The exact-term views (vocabulary, IDF and naive Bayes weights
per term) are plain grouped DataFrame jobs: every per-term statistic is a
sum over documents, so partial aggregation combines frequent terms map-side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.text import spanish_stop_words, tokens
from riskframe.functions.values import round_half_up
from riskframe.operators.evaluation import ratio
from riskframe.operators.models import split_part

NUM_BUCKETS = 2048
SMOOTHING = 1.0


def tokenize(df: DataFrame, text: str = "texto_limpio", key: str = "review_id") -> DataFrame:
    """Lower-cased tokens split on white-space runs; null or blank text gives an empty array."""
    return df.select(key, tokens(text).alias("tokens"))


def remove_stop_words(df: DataFrame, words: list[str] | None = None, col: str = "tokens") -> DataFrame:
    """Drop stop words, ignoring case, keeping order and repeats (a hash-set lookup per token)."""
    words = spanish_stop_words() if words is None else words
    remover = StopWordsRemover(inputCol=col, outputCol="__kept", stopWords=words, caseSensitive=False)
    return remover.transform(df).drop(col).withColumnRenamed("__kept", col)


def hashing_tf(df: DataFrame, key: str = "review_id", col: str = "tokens",
               num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Token counts per hash bucket, one row per review and non-empty bucket.

    Buckets are MLlib's MurmurHash3 buckets, read from the sparse vector's own arrays.
    """
    tf = HashingTF(inputCol=col, outputCol="__tf", numFeatures=num_buckets, binary=False).transform(df)
    sparse = F.unwrap_udt("__tf")
    entries = F.arrays_zip(sparse["indices"].alias("bucket"), sparse["values"].alias("count"))
    return tf.select(key, F.explode(entries).alias("e")).select(
        key, F.col("e.bucket").cast("int").alias("bucket"), F.col("e.count").cast("double").alias("count"))


def term_counts(filtered: DataFrame, groups: list[str] | None = None, col: str = "tokens") -> DataFrame:
    """Per term, and per value of the ``groups`` columns: documents ``docs`` and ``occurrences``.

    A document is one row, so its distinct terms and all its terms are counted
    side by side and only vocabulary-sized sums are shuffled.
    """
    entry = lambda docs, n: lambda term: F.struct(term.alias("term"), F.lit(docs).alias("docs"), F.lit(n).alias("n"))
    entries = F.concat(F.transform(F.array_distinct(col), entry(1, 0)), F.transform(col, entry(0, 1)))
    groups = list(groups or [])
    return filtered.select(*groups, F.explode(entries).alias("e")).groupBy(*groups, F.col("e.term").alias("term")).agg(
        F.sum("e.docs").alias("docs"), F.sum("e.n").alias("occurrences"))


def text_term_counts(filtered: DataFrame, col: str = "tokens") -> DataFrame:
    """Vocabulary: documents containing each term and its total occurrences."""
    return term_counts(filtered, col=col)


def tf_idf(filtered: DataFrame, col: str = "tokens") -> DataFrame:
    """Document frequency and ``idf = ln((N + 1) / (df + 1))`` of every term over the documents given."""
    docs = filtered.select(F.count(F.lit(1))).scalar()
    df_ = filtered.select(F.explode(F.array_distinct(col)).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"))
    idf = F.log((docs.cast("double") + 1.0) / (F.col("doc_freq").cast("double") + 1.0))
    return df_.select("term", "doc_freq", idf.alias("idf"))


def index_labels(df: DataFrame, label: str = "sentimiento") -> DataFrame:
    """Labels by falling frequency, ties by label, with their 0-based index."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("reviews"))
    order = Window.orderBy(F.col("reviews").desc(), F.col(label).asc())
    return counts.select(F.col(label).alias("label"), "reviews",
                         (F.row_number().over(order) - 1).cast("double").alias("index"))


def naive_bayes_terms(filtered: DataFrame, label: str = "sentimiento", col: str = "tokens",
                      smoothing: float = SMOOTHING) -> DataFrame:
    """Multinomial naive Bayes on TF-IDF weights, per class and exact term.

    ``log_prior = ln((n_c + a) / (N + K a))`` and
    ``log_theta = ln((W_ct + a) / (W_c + V a))``, where ``W_ct`` sums the
    term's weight (count times idf) over the class's documents. Every term is
    reported for every class: the K class labels (a model-sized list) reach
    each term row through a scalar subquery, then the observed weights join
    on (class, term).

    All sums derive from one count per class and term.
    """
    docs = filtered.filter(F.col(label).isNotNull())
    total_docs = docs.select(F.count(F.lit(1))).scalar()
    counts = term_counts(docs, [label], col)
    doc_freq = counts.groupBy("term").agg(F.sum("docs").alias("doc_freq"))
    idf = doc_freq.select(
        "term", F.log((total_docs.cast("double") + 1.0) / (F.col("doc_freq").cast("double") + 1.0)).alias("idf"))
    weights = counts.join(idf, "term").select(label, "term", (F.col("occurrences") * F.col("idf")).alias("w"))
    classes = docs.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    k = classes.select(F.count(F.lit(1))).scalar()
    vocab = doc_freq.select(F.count(F.lit(1))).scalar()
    class_w = weights.groupBy(label).agg(F.sum("w").alias("w_c"))
    class_rows = classes.join(class_w, label, "left").select(
        F.struct(F.col(label).alias("label"), "n_c", F.coalesce("w_c", F.lit(0.0)).alias("w_c")).alias("c"))
    class_list = class_rows.agg(F.collect_list("c")).scalar()
    grid = idf.select("term", F.explode(class_list).alias("c")).select("term", "c.*")
    joined = grid.join(weights.withColumnRenamed(label, "label"), ["label", "term"], "left")
    a = F.lit(float(smoothing))
    log_prior = F.log((F.col("n_c").cast("double") + a) / (total_docs.cast("double") + k.cast("double") * a))
    log_theta = F.log((F.coalesce("w", F.lit(0.0)) + a) / (F.col("w_c") + vocab.cast("double") * a))
    return joined.select("label", "term", log_prior.alias("log_prior"), log_theta.alias("log_theta"))


def text_pipeline(text: str = "texto_limpio", label: str = "sentimiento", words: list[str] | None = None,
                  num_buckets: int = NUM_BUCKETS, smoothing: float = SMOOTHING) -> Pipeline:
    """The sentiment pipeline: tokens, stop words, hashed TF, IDF, label index, naive Bayes."""
    words = spanish_stop_words() if words is None else words
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, coalesce(`{text}`, '') AS __text FROM __THIS__"),
        RegexTokenizer(inputCol="__text", outputCol="__tokens", pattern=r"\s+", gaps=True,
                       toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="__tokens", outputCol="__kept", stopWords=words, caseSensitive=False),
        HashingTF(inputCol="__kept", outputCol="__tf", numFeatures=num_buckets, binary=False),
        IDF(inputCol="__tf", outputCol="__features", minDocFreq=0),
        StringIndexer(inputCol=label, outputCol="__label", handleInvalid="error",
                      stringOrderType="frequencyDesc"),
        NaiveBayes(featuresCol="__features", labelCol="__label", smoothing=smoothing, modelType="multinomial"),
    ])


def scoring_model(fitted: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its label indexer, so unlabelled text can be scored."""
    indexer = fitted.stages[5]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel(stages=fitted.stages[:5] + fitted.stages[6:] + [to_label])


def classify_texts(train: DataFrame, df: DataFrame, key: str = "review_id", label: str = "sentimiento") -> DataFrame:
    """Fit the pipeline on labelled training reviews and classify every review of ``df``."""
    fitted = text_pipeline(label=label).fit(train.filter(F.col(label).isNotNull()))
    scored = scoring_model(fitted).transform(df)
    return scored.select(key, "predicted", F.array_max(vector_to_array("probability")).alias("probability"))


def label_quality(known: DataFrame, scored: DataFrame, label: str = "sentimiento", digits: int = 4) -> DataFrame:
    """Precision, recall and F1 per label over ``scored``, which has the true and the ``predicted`` label.

    Labels that occur only in ``known``, the training reviews, get a row too.
    """
    def entry(name, held_out, predicted, correct):
        return F.struct(F.col(name).alias("label"), F.lit(held_out).alias("held_out"), F.lit(predicted).alias("predicted"),
                        correct.alias("correct"))

    right = (F.col(label) == F.col("predicted")).cast("int")
    entries = scored.select(F.explode(F.array(entry(label, 1, 0, right), entry("predicted", 0, 1, F.lit(0)))).alias("e"))
    entries = entries.unionByName(known.select(entry(label, 0, 0, F.lit(0)).alias("e")))
    counts = entries.groupBy("e.label").agg(*[F.sum(f"e.{c}").alias(c) for c in ("held_out", "predicted", "correct")])
    precision = ratio(F.col("correct"), F.col("predicted"))
    recall = ratio(F.col("correct"), F.col("held_out"))
    f1 = ratio(F.lit(2.0) * precision * recall, precision + recall)
    return counts.select("label", "held_out", "predicted", "correct", round_half_up(precision, digits).alias("precision"),
                         round_half_up(recall, digits).alias("recall"), round_half_up(f1, digits).alias("f1"))


def review_split(df: DataFrame, key: str = "review_id") -> tuple[DataFrame, DataFrame]:
    """Labelled reviews split by the seeded md5 rule into training and held-out parts."""
    labelled = df.filter(F.col("sentimiento").isNotNull()).withColumn("__part", split_part(key))
    return (labelled.filter(F.col("__part") == "train").drop("__part"),
            labelled.filter(F.col("__part") == "test").drop("__part"))
