"""Encoding and decoding text columns with a SentencePiece vocabulary.

Null and empty texts have no ids, and no ids decode to empty text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.piece_model import PieceModel
from riskframe.llm.tables import documents

MODEL_FILE = "piece_bpe_32k.model"
ROWS = 500


def model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(2)
def vocabulary_of(model: bytes, merges: bool = True) -> PieceModel:
    """The vocabulary, kept with the words it has seen for the next tasks of this Python worker."""
    return PieceModel.load(model, merges)


def encoder(model: bytes, place: int, merges: bool = True):
    """Ids of the texts in the column at ``place``, as a function of an Arrow batch made once per task."""
    def convert():
        vocabulary = vocabulary_of(model, merges)

        def apply(rows: pa.RecordBatch) -> pa.Array:
            ids = [np.array(vocabulary.encode(text.as_py() or ""), np.int32) for text in rows.column(place)]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
        return apply
    return convert


def decoder(model: bytes, place: int):
    """Texts of the ids in the column at ``place``, made like :func:`encoder`."""
    def convert():
        vocabulary = vocabulary_of(model)
        numbers = lambda ids: ids.values.to_numpy().tolist() if ids.is_valid else []
        return lambda rows: pa.array([vocabulary.decode(numbers(ids)) for ids in rows.column(place)], pa.string())
    return convert


def with_columns(df: DataFrame, fields: list[T.StructField], converts: list) -> DataFrame:
    """Add columns in one pass through Python; each may read those before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = [convert() for convert in converts]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                for field, apply in zip(fields, functions):
                    rows = pa.RecordBatch.from_arrays([*rows.columns, apply(rows)], [*rows.schema.names, field.name])
                yield rows

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *fields]))


def ids_field(name: str) -> T.StructField:
    return T.StructField(name, T.ArrayType(T.IntegerType()))


def encoded(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids", merges: bool = True) -> DataFrame:
    """The documents with the ids of their texts; a column named ``ids_col`` is replaced."""
    docs = docs.drop(ids_col)
    return with_columns(docs, [ids_field(ids_col)], [encoder(model, docs.columns.index(text_col), merges)])


def decoded(rows: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """The rows with the text of their ids; a column named ``text_col`` is replaced."""
    rows = rows.drop(text_col)
    return with_columns(rows, [T.StructField(text_col, T.StringType())], [decoder(model, rows.columns.index(ids_col))])


def encoded_and_decoded(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids",
                        decoded_col: str = "decoded") -> DataFrame:
    """The documents with their ids and the text these give back, from one Python worker and vocabulary per task."""
    docs = docs.drop(ids_col, decoded_col)
    return with_columns(docs, [ids_field(ids_col), T.StructField(decoded_col, T.StringType())],
                        [encoder(model, docs.columns.index(text_col)), decoder(model, len(docs.columns))])


def piece_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its exact text."""
    model = model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    both = encoded_and_decoded(documents(spark, tables_dir).select("doc_id", "text"), model)
    return both.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))
