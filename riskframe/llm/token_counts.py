"""Token counts per field and line, from one encoding of the whole document.

The fields of a row are joined by line feeds and encoded once with a byte-pair
vocabulary. The tokens' byte lengths give each token's span, and a search of
the spans' starts (or ends) in the sections' bounds assigns every token to one
section. A token that crosses a boundary belongs to the section in which it
starts, or in which it ends, as the caller says. The counts of a document's
sections therefore add up to its token count.

A section is a line of a field, line feed included. A null field counts as
empty, and an empty field is one section that holds the line feed behind it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.tables import documents

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS_OUT = 50_000
#: White space as the split pattern knows it, in runs too long for the pattern.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the byte length of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


def encoded(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text. A long run of white space is one piece up to its last character, which belongs to what follows."""
    parts, last = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[last:run.start()], disallowed_special=()),
                  np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32)]
        last = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[last:], disallowed_special=())])


def section_counts(fields: list[str], encoding: tiktoken.Encoding, lengths: np.ndarray,
                   crossing: str = "start") -> list[tuple[int, int, int, int]]:
    """(field number, line number, characters, tokens) for every line of every field."""
    lines = [(k, n, line) for k, text in enumerate(fields) for n, line in enumerate(text.split("\n"))]
    sizes = np.array([len(line.encode()) + 1 for _, _, line in lines])
    sizes[-1] -= 1
    tokens = lengths[encoded("\n".join(fields), encoding)]
    ends = np.cumsum(tokens)
    places = ends - tokens if crossing == "start" else ends - 1
    owner = np.searchsorted(np.cumsum(sizes), places, "right")
    counts = np.bincount(owner, minlength=len(lines)).tolist()
    return [(k, n, len(line), count) for (k, n, line), count in zip(lines, counts)]


def token_counts(docs: DataFrame, fields: list[str], rank_file: str, id_col: str = "doc_id",
                 crossing: str = "start") -> DataFrame:
    """One row per document, field and line: ``n_chars`` and ``n_tokens``.

    ``rank_file`` is a vocabulary file that the driver can read; Spark hands it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = load_encoding(SparkFiles.get(name))

        def block(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), pa.array([fields[k] for k in columns[1]], pa.string()),
                 *[pa.array(c, pa.int64()) for c in columns[2:]]], [id_col, "field", "line", "n_chars", "n_tokens"])

        for batch in batches:
            id_type, rows = batch.column(0).type, []
            for key, *texts in zip(*batch.columns):
                texts = [text.as_py() or "" for text in texts]
                rows += [(key.as_py(), *counts) for counts in section_counts(texts, encoding, lengths, crossing)]
                if len(rows) >= ROWS_OUT:
                    yield block(rows)
                    rows = []
            if rows:
                yield block(rows)

    texts = [docs[c].cast("string").alias(f"field_{k}") for k, c in enumerate(fields)]
    return docs.select(docs[id_col], *texts).mapInArrow(
        run, f"{id_col} {kind}, field string, line long, n_chars long, n_tokens long")


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of all documents, their source names included."""
    return token_counts(documents(spark, tables_dir), ["source", "text"], os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
