"""Reading, staging and word expressions shared by the training-text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import read_table, work_root

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Runs of digits, letters A to Z and characters beyond ASCII, and what lies between them.
LETTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_LETTERS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared work folder."""
    return f"{work_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and values such as row numbers stay fixed.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def labelled_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether an id belongs to one of ``folds`` equal parts, by CRC-32 of the id as text; null belongs to none."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def lower_words(text: Column) -> Column:
    """The runs of :data:`LETTERS` in a text, with A to Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_LETTERS), "")
