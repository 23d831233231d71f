"""Each position of a topic once on a stream, with a state that holds ranges of offsets.

Exported copies of a topic overlap, so a message can arrive again in any later
micro-batch. Offsets are dense, so what has been seen is kept as ranges: one
range for a block of offsets without gaps, instead of an entry per message.
Blocks also spread a busy topic partition over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16
NO_TIME = -(1 << 63)
COLUMNS = "topic string, partition int, offset long, key binary, value binary, micros long"


def in_ranges(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the sorted ranges, ends excluded."""
    at = np.searchsorted(starts, offsets, side="right") - 1
    return (at >= 0) & (offsets < ends[at]) if len(starts) else np.zeros(len(offsets), bool)


def merged_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges in order; those that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    first = np.r_[True, starts[1:] > ends[:-1]][:len(starts)]
    return starts[first], ends[np.r_[first[1:], True][:len(ends)]]


def unseen_messages(position: tuple, messages: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Messages of one block of offsets that have not been delivered before."""
    starts, ends = (np.array(bounds, np.int64) for bounds in (state.get if state.exists else ([], [])))
    for some in messages:
        offsets = some["offset"].to_numpy(np.int64)
        new = ~some["offset"].duplicated().to_numpy() & ~in_ranges(offsets, starts, ends)
        starts, ends = merged_ranges(np.r_[starts, offsets[new]], np.r_[ends, offsets[new] + 1])
        yield some[new].drop(columns="block")
    state.update((starts.tolist(), ends.tolist()))


def once_per_position(stream: DataFrame) -> DataFrame:
    """The messages of a stream, each (topic, partition, offset) once: position, ``key``, ``value`` and ``timestamp``.

    Times travel as microseconds, which every timestamp fits. Nulls in a
    position are equal to each other.
    """
    columns = stream.select(
        "topic", F.coalesce("partition", F.lit(-1)).alias("partition"), F.coalesce("offset", F.lit(-1)).alias("offset"), "key", "value",
        F.coalesce(F.unix_micros("timestamp"), F.lit(NO_TIME)).alias("micros"))
    blocks = columns.withColumn("block", F.shiftright("offset", BLOCK_BITS))
    once = blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        unseen_messages, COLUMNS, "starts array<long>, ends array<long>", "append", "NoTimeout")
    return once.select(
        "topic", F.nullif("partition", F.lit(-1)).alias("partition"), F.nullif("offset", F.lit(-1)).alias("offset"), "key", "value",
        F.timestamp_micros(F.nullif("micros", F.lit(NO_TIME))).alias("timestamp"))
