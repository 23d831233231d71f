"""Text jobs over the review table (``review_texts``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import tokens
from riskframe.operators import text as tx
from riskframe.session import new_run_dir, read_table
from riskframe.sources.sinks import save_model

REVIEWS_TABLE = "review_texts"


def reviews(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, REVIEWS_TABLE)


def filtered_tokens(spark, tables_dir, labelled_only: bool = False) -> DataFrame:
    """Review id, label and tokens after stop-word removal."""
    df = reviews(spark, tables_dir)
    if labelled_only:
        df = df.filter(F.col("sentimiento").isNotNull())
    return tx.remove_stop_words(df.select("review_id", "sentimiento", tokens("texto_limpio").alias("tokens")))


def tokenize_job(spark, tables_dir):
    return tx.tokenize(reviews(spark, tables_dir))


def remove_stop_words_job(spark, tables_dir):
    return filtered_tokens(spark, tables_dir).select("review_id", "tokens")


def hashing_tf_job(spark, tables_dir):
    return tx.hashing_tf(filtered_tokens(spark, tables_dir))


def text_term_counts_job(spark, tables_dir):
    return tx.text_term_counts(filtered_tokens(spark, tables_dir))


def tf_idf_job(spark, tables_dir):
    return tx.tf_idf(filtered_tokens(spark, tables_dir, labelled_only=True))


def index_labels_job(spark, tables_dir):
    return tx.index_labels(reviews(spark, tables_dir))


def naive_bayes_fit_job(spark, tables_dir):
    return tx.naive_bayes_terms(filtered_tokens(spark, tables_dir, labelled_only=True))


def classify_texts_job(spark, tables_dir):
    df = reviews(spark, tables_dir)
    train, _ = tx.review_split(df)
    return tx.classify_texts(train, df)


def train_and_evaluate_sentiment_job(spark, tables_dir, out_dir: str | None = None):
    """Fit the sentiment model, save it with its text stages, and measure it per label on held-out reviews."""
    out_dir = out_dir or new_run_dir(spark, "sentiment")
    train, held_out = tx.review_split(reviews(spark, tables_dir))
    model = tx.scoring_model(tx.text_pipeline().fit(train))
    save_model(model, os.path.join(out_dir, "model"))
    return tx.label_quality(train, model.transform(held_out))
