"""Main text of HTML pages by a recurrent block labeller.

A page becomes the sequence of its leaf text blocks. A bidirectional LSTM in
numpy reads each block's tag path and hashed words and labels every block as
article text or not, with the whole page as context. The labelled blocks are
joined by line feeds. The weights come from :mod:`riskframe.llm.html_training`.

Null and empty pages, and pages without article text, give empty text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.html_blocks import block_features, page_blocks
from riskframe.session import read_table

WEIGHTS = os.path.join(os.path.dirname(__file__), "html_labeller.npz")
SLICE_ROWS = 128
BATCH_STEPS = 20_000

Weights = dict[str, np.ndarray]


def load_weights(path: str = WEIGHTS) -> Weights:
    with np.load(path) as file:
        return {name: file[name].astype(np.float32) for name in file.files}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def run_direction(gates: np.ndarray, recurrent: np.ndarray) -> np.ndarray:
    """Hidden states (steps, pages, units) of one LSTM, from its inputs' share of the gates."""
    steps, pages, width = gates.shape
    units = width // 4
    hidden, cell = np.zeros((pages, units), np.float32), np.zeros((pages, units), np.float32)
    states = np.empty((steps, pages, units), np.float32)
    for t in range(steps):
        z = gates[t] + hidden @ recurrent
        keep, take, give = (sigmoid(z[:, k * units:(k + 1) * units]) for k in range(3))
        cell = keep * cell + take * np.tanh(z[:, 3 * units:])
        states[t] = hidden = give * np.tanh(cell)
    return states


def mirrored(lengths: np.ndarray, steps: int) -> np.ndarray:
    """For (step, page) the step that mirrors it within the page; padding stays behind the page."""
    t = np.arange(steps)[:, None]
    return np.where(t < lengths, lengths - 1 - t, t)


def label_pages(pages: list[np.ndarray], weights: Weights) -> list[np.ndarray]:
    """Log odds of article text for every block of every page, from the pages' block features."""
    lengths = np.array([len(page) for page in pages])
    steps = int(lengths.max(initial=0))
    if not steps:
        return [np.zeros(0, np.float32) for _ in pages]
    flat = np.concatenate(pages)
    step, page = np.concatenate([np.arange(n) for n in lengths]), np.repeat(np.arange(len(pages)), lengths)
    logits = flat @ weights["direct"] + weights["bias"]
    for side in ("forward", "backward"):
        gates = np.zeros((steps, len(pages), weights[f"{side}_bias"].size), np.float32)
        at = step if side == "forward" else mirrored(lengths, steps)[step, page]
        gates[at, page] = flat @ weights[f"{side}_input"] + weights[f"{side}_bias"]
        logits = logits + run_direction(gates, weights[f"{side}_recurrent"])[at, page] @ weights[f"{side}_output"]
    return np.split(logits, np.cumsum(lengths)[:-1])


def main_texts(pages: list[str | None], weights: Weights) -> list[str]:
    """Article text of each page. Pages of like length are labelled together."""
    blocks = [page_blocks(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if blocks[k]), key=lambda k: len(blocks[k]))
    while order:
        size = max(1, BATCH_STEPS // len(blocks[order[-1]]))
        batch, order = order[-size:], order[:-size]
        for k, odds in zip(batch, label_pages([block_features(blocks[k]) for k in batch], weights)):
            texts[k] = "\n".join(block.text for block, odd in zip(blocks[k], odds) if odd > 0)
    return texts


def extracted_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", weights: Weights | None = None) -> DataFrame:
    """The pages with their HTML column replaced by ``text_col``, the main text; a column of that name is replaced."""
    weights = weights or load_weights()
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                texts = main_texts(rows.column(0).to_pylist(), weights)
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(texts, pa.string())], [*kept, text_col])

    schema = pages.select(*kept, F.lit("").alias(text_col)).schema
    return pages.select(html_col, *kept).mapInArrow(run, schema)


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extracted_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
