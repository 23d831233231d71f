"""From raw documents to an encoded training mix.

Documents pass the quality rules, lose exact and near duplicates, are mixed to
the sources' target weights and are encoded as SentencePiece ids. Each stage
takes (session, documents, tables folder); its result is written to the shared
work folder before the next one reads it. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.exact_dedup import drop_exact_duplicates
from riskframe.llm.mixing import mixed_documents
from riskframe.llm.piece_encoding import MODEL_FILE, encoded, model_bytes
from riskframe.llm.quality_rules import drop_rejected
from riskframe.llm.simhash_dedup import drop_near_duplicates
from riskframe.llm.tables import documents, stage
from riskframe.session import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_rejected(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return encoded(docs, model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
