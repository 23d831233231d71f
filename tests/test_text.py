"""Tokens, stop words, hashed term counts, IDF and naive Bayes on small review sets."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riskframe.functions.text import spanish_stop_words, tokens
from riskframe.operators import text as tx
from riskframe.plans.text import filtered_tokens

REVIEWS = "review_id bigint, texto_limpio string, sentimiento string"
# Reviews below are made up for the test.
THREE = [(1, "Muy BUENO  bueno servicio", "pos"), (2, "el servicio no es bueno", "neg"),
         (3, "excelente servicio", "pos")]


def _filtered(spark, rows):
    df = spark.createDataFrame(rows, REVIEWS)
    toks = df.select("review_id", "sentimiento", tokens("texto_limpio").alias("tokens"))
    return tx.remove_stop_words(toks)


def test_stop_word_preset(spark):
    words = spanish_stop_words()
    assert len(words) == 310
    assert {"muy", "el", "no", "es", "ser", "si", "vosotros"} <= set(words)
    assert "sentido" not in words and "vosostros" not in words


def test_tokens_and_stop_words(spark):
    rows = THREE + [(4, None, None), (5, "  \t\n ", None), (6, "Ñandú  CAFÉ\u000bók 🙂!", None)]
    df = spark.createDataFrame(rows, REVIEWS)
    toks = {r["review_id"]: r["tokens"] for r in tx.tokenize(df).collect()}
    assert toks[1] == ["muy", "bueno", "bueno", "servicio"]
    assert toks[4] == [] and toks[5] == []
    assert toks[6] == ["ñandú", "café", "ók", "🙂!"]
    kept = {r["review_id"]: r["tokens"] for r in _filtered(spark, rows).collect()}
    assert kept[1] == ["bueno", "bueno", "servicio"]
    assert kept[2] == ["servicio", "bueno"]
    assert kept[3] == ["excelente", "servicio"]


def test_hashing_buckets_and_counts(spark):
    tf = {(r["review_id"], r["bucket"]): r["count"] for r in tx.hashing_tf(_filtered(spark, THREE)).collect()}
    assert tf[(1, 1934)] == 2.0 and tf[(1, 1959)] == 1.0 and tf[(3, 314)] == 1.0
    assert sum(v for (rid, _), v in tf.items() if rid == 1) == 3.0


def test_idf_and_naive_bayes(spark):
    filtered = _filtered(spark, THREE)
    idf = {r["term"]: (r["doc_freq"], r["idf"]) for r in tx.tf_idf(filtered).collect()}
    assert idf["bueno"] == (2, math.log(4 / 3))
    assert idf["servicio"] == (3, 0.0)
    assert idf["excelente"] == (1, math.log(2))
    nb = {(r["label"], r["term"]): r for r in tx.naive_bayes_terms(filtered).collect()}
    assert len(nb) == 2 * 3
    assert abs(math.exp(nb[("pos", "bueno")]["log_prior"]) - 0.6) < 1e-12
    assert abs(math.exp(nb[("neg", "servicio")]["log_prior"]) - 0.4) < 1e-12
    w_pos = 2 * math.log(4 / 3) + math.log(2)
    assert abs(nb[("pos", "excelente")]["log_theta"] - math.log((math.log(2) + 1) / (w_pos + 3))) < 1e-12
    assert abs(nb[("neg", "excelente")]["log_theta"] - math.log(1 / (math.log(4 / 3) + 3))) < 1e-12


def test_labels_and_classification(spark):
    rows = []
    for i in range(60):
        rows.append((i, "excelente servicio amable" if i % 2 else "mala atención lento", "positivo" if i % 2 else
                     "negativo"))
    rows += [(100, None, None), (101, "excelente", None), (102, "lento mala", None)]
    df = spark.createDataFrame(rows, REVIEWS)
    labels = [tuple(r) for r in tx.index_labels(df).orderBy("index").collect()]
    assert labels == [("negativo", 30, 0.0), ("positivo", 30, 1.0)]
    out = {r["review_id"]: r for r in tx.classify_texts(df, df).collect()}
    assert len(out) == len(rows)
    assert out[101]["predicted"] == "positivo" and out[102]["predicted"] == "negativo"
    assert all(0.0 <= r["probability"] <= 1.0 for r in out.values())


def test_term_counts_cover_every_token(spark, sf001):
    filtered = filtered_tokens(spark, sf001)
    counts = tx.text_term_counts(filtered)
    total = filtered.select(F.sum(F.size("tokens"))).first()[0]
    assert counts.agg(F.sum("occurrences")).first()[0] == total
    docs = counts.agg(F.max("docs")).first()[0]
    assert docs <= filtered.count()
