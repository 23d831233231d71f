"""A trie of conversations by their turns, showing which openings are shared and what storing them once would save.

A node stands for a distinct sequence of first turns, the root for none; its
members are the conversations that begin with it. The trie is built as a burst
trie. Every conversation starts in the root's container. A container that holds
more turns than ``limit`` bursts: what all its conversations share becomes a
chain of nodes, and the rest goes to one container per next turn. Containers
that are small enough are sorted and swept into nodes, many at a time, and the
nodes above them are summed up from below.

Equal conversations are merged before that, so they never fill a container.
One conversation's turns, 40 bytes each without their texts, must fit in a task.

Turns are ordered by number, null first, then by a hash of their content. Null
roles and texts count as empty. Turns without a conversation id belong to no
conversation and are left out. Repeated turns count each time. An empty table
gives no nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import stage

CONTAINER_TURNS = 10_000
#: Conversation ids are joined to text in ranges of this many ids before they are hashed.
ID_RANGE = 1024
OUTPUT_ROWS = 10_000
NO_ENDS = sha256().hexdigest()

NODE = pa.schema({"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
                  "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "burst": pa.string(), "level": pa.int32()})
NODE_SQL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
            "ends_sha256 string, burst string, level int")


def conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of a turn table: its ``turns`` in order, each a content hash ``id`` and the text's ``bytes``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct(turns["turn"], F.md5(content.cast("binary")).alias("id"), F.octet_length(text).cast("long").alias("bytes"))
    gathered = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes"))))


def key(ids: Column) -> Column:
    return F.md5(F.array_join(ids, "").cast("binary"))


def hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, first id and hash of all ids of each sequence, from rows sorted by sequence and id range."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def groups() -> Iterator[tuple]:
        for _, parts in groupby(rows, itemgetter(0)):
            digest, size, first = sha256(), 0, None
            for _, _, n, least, ids in parts:
                digest.update(("," * (size > 0) + ids).encode())
                size, first = size + n, least if first is None else first
            yield first, size, digest.hexdigest()

    found = groups()
    while some := list(islice(found, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["conv_id", "n", "ends"])


def distinct_sequences(convs: DataFrame) -> DataFrame:
    """Each distinct turn sequence: turn ``ids`` and ``bytes``, conversations ``n``, the smallest ``conv_id`` and the hash of all."""
    convs = stage(convs.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.bytes").alias("bytes")), "turn-sequences")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    ranges = convs.groupBy(key(F.col("ids")).alias("sequence"), F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), F.array_join(ids, ",").alias("members"))
    merged = ranges.repartition("sequence").sortWithinPartitions("sequence", "part").mapInArrow(hashed_ends, "conv_id long, n long, ends string")
    return convs.join(merged, "conv_id")


def shared_length(a: Column, b: Column) -> Column:
    """Length of the common beginning of two arrays."""
    shorter = F.least(F.size(a), F.size(b))
    unequal = F.filter(F.sequence(F.lit(1), shorter), lambda k: F.get(a, k - 1) != F.get(b, k - 1))
    return F.when(shorter == 0, 0).otherwise(F.coalesce(F.get(unequal, F.lit(0)) - 1, shorter))


def burst(rows: DataFrame, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Containers of at most ``limit`` turns or one sequence, and for each level the containers that burst.

    The sequences of a container share their first ``depth`` turns, hashed in
    ``head``. A burst container has its ``opening``, the turns shared by all.
    """
    rows = rows.withColumns({"head": key(F.array().cast("array<string>")), "depth": F.lit(0), "burst": F.lit(None).cast("string"),
                             "parent_conv_id": F.lit(None).cast("long"), "level": F.lit(0)})
    small, bursts = [], []
    while True:
        rows = stage(rows, "containers")
        large = stage(rows.groupBy("head").agg(F.sum(F.size("ids") - F.col("depth") + 1).alias("turns"), F.count(F.lit(1)).alias("rows"))
                      .filter((F.col("turns") > limit) & (F.col("rows") > 1)).select("head"), "large-containers")
        small.append(rows.join(large, "head", "left_anti"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, small), bursts
        inside = rows.join(large, "head")
        found = inside.groupBy("head", "depth", "burst", "parent_conv_id", "level").agg(
            F.min(F.struct("ids", "bytes", "ends")).alias("least"), F.max("ids").alias("most"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"))
        found = found.withColumn("opening", shared_length(F.col("least.ids"), F.col("most")))
        found = found.withColumn("ends", F.when(F.size("least.ids") == F.col("opening"), F.col("least.ends")).otherwise(NO_ENDS))
        bursts.append(stage(found.withColumn("bytes", F.slice("least.bytes", F.lit(1), F.col("opening"))).drop("least", "most"), "burst-containers"))
        to = bursts[-1].select("head", "opening", F.col("conv_id").alias("first"))
        rows = inside.join(to, "head").filter(F.size("ids") > F.col("opening")).select(
            "ids", "bytes", "n", "conv_id", "ends", key(F.slice("ids", F.lit(1), F.col("opening") + 1)).alias("head"), (F.col("opening") + 1).alias("depth"),
            F.col("head").alias("burst"), F.col("first").alias("parent_conv_id"), (F.col("level") + 1).alias("level"))


def swept(sequences: Iterable[tuple], top: int, parent_conv: int | None) -> Iterator[tuple]:
    """Nodes from depth ``top`` on of sorted sequences (ids, bytes, n, conv_id, ends) that share their first ``top`` turns; the top node comes first."""
    nodes, path, before = [], [], None
    depth, parent, size, n, first, children, leaves, saved, end = range(9)

    def close(until: int) -> None:
        while len(path) > until:
            node = path.pop()
            node[leaves] = node[leaves] or 1
            node[saved] += (node[n] - 1) * node[size]
            if path:
                up = path[-1]
                up[n], up[first], up[children] = up[n] + node[n], min(up[first], node[first]), up[children] + 1
                up[leaves], up[saved] = up[leaves] + node[leaves], up[saved] + node[saved]

    for ids, sizes, count, conv, ends in sequences:
        shared = top - 1 if before is None else top
        while before is not None and shared < min(len(ids), len(before)) and ids[shared] == before[shared]:
            shared += 1
        close(shared - top + 1)
        for d in range(shared + 1, len(ids) + 1):
            path.append([d, path[-1] if path else None, sizes[d - 1] if d else 0, 0, conv, 0, 0, 0, NO_ENDS])
            nodes.append(path[-1])
        path[-1][n], path[-1][first], path[-1][end], before = count, conv, ends, ids
    close(0)
    for node in nodes:
        above = node[parent][first] if node[parent] else parent_conv
        yield node[first], node[depth], above, node[n], node[children], node[leaves], node[saved], node[end]


def container_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of whole containers; each container's top node carries the burst container above it and its own level."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def nodes() -> Iterator[tuple]:
        for (_, top, above, parent_conv, level), members in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
            for k, node in enumerate(swept(map(itemgetter(5, 6, 7, 8, 9), members), top, parent_conv)):
                yield (*node, above if k == 0 else None, level if k == 0 else None)

    found = nodes()
    while some := list(islice(found, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), NODE.types)], schema=NODE)


def burst_nodes(level: DataFrame, below: DataFrame) -> DataFrame:
    """The chain of nodes of each burst container, from the sums over the nodes right ``below`` it."""
    sums = below.groupBy("burst").agg(F.count(F.lit(1)).alias("n_below"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below"))
    nodes = level.join(sums.withColumnRenamed("burst", "head"), "head").withColumn("at", F.explode(F.sequence("depth", "opening")))
    size = F.coalesce(F.get("bytes", F.col("at") - 1), F.lit(0))
    from_below = Window.partitionBy("head").orderBy(F.desc("at"))
    top, last = F.col("at") == F.col("depth"), F.col("at") == F.col("opening")
    return nodes.select(
        "conv_id", F.col("at").cast("long").alias("depth"), F.when(top, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("n_below")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved_below") + F.sum((F.col("n_convs") - 1) * size).over(from_below)).alias("saved_tokens"),
        F.when(last, F.col("ends")).otherwise(NO_ENDS).alias("ends_sha256"), F.when(top, F.col("burst")).alias("burst"), F.when(top, F.col("level")).alias("level"))


def conversation_trie(convs: DataFrame, limit: int = CONTAINER_TURNS) -> DataFrame:
    """One row per node: who is in it, its place in the trie, and what sharing its subtree's turns would save.

    ``convs`` has the columns of :func:`conversations`, one row per id. A node
    is known by ``depth`` and its smallest member ``conv_id``. ``saved_tokens``
    counts the bytes of texts that repeat below it; ``ends_sha256`` hashes the
    ids of the conversations that end there, ascending and joined by commas.
    """
    containers, bursts = burst(distinct_sequences(convs), limit)
    ordered = containers.select("head", "depth", "burst", "parent_conv_id", "level", "ids", "bytes", "n", "conv_id", "ends")
    parts = [stage(ordered.repartition("head").sortWithinPartitions("head", "ids").mapInArrow(container_nodes, NODE_SQL), "trie-nodes")]
    for number, level in reversed(list(enumerate(bursts))):
        below = reduce(DataFrame.unionByName, parts).filter(F.col("level") == number + 1)
        parts.append(stage(burst_nodes(level, below), "trie-nodes"))
    return reduce(DataFrame.unionByName, parts).drop("burst", "level")
