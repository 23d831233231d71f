"""Finding documents that a rerun batch stored a second time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.spec import HEART, RecordSpec

RERUN_MINUTES = 10


def rerun_copies(docs: DataFrame, minutes: int = RERUN_MINUTES, spec: RecordSpec = HEART) -> DataFrame:
    """``record_id`` of each copy, and ``earlier``, the latest time of an equal document at most ``minutes`` before it.

    Documents are equal when all columns but the id and the time are; nulls
    equal nulls and -0.0 equals 0.0. Equal documents with one time are separate
    messages of a batch. Documents without any record field are never copies,
    as nothing shows that they are the same message. Only the distinct times
    of each content are compared, so a content that is stored over and over
    does not gather its documents in one task.
    """
    numbers = {name for name, kind in docs.dtypes if kind == "double"}
    content = [(F.col(c) + F.lit(0.0)).alias(c) if c in numbers else F.col(c) for c in docs.columns if c not in ("record_id", "timestamp")]
    known = F.coalesce(*[F.col(name).cast("string") for name in spec.names]).isNotNull()
    keyed = docs.filter(known).select("record_id", "timestamp", F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256).alias("content"))
    times = keyed.select("content", "timestamp").distinct()
    before = F.lag("timestamp").over(Window.partitionBy("content").orderBy("timestamp"))
    repeated = times.withColumn("earlier", before).filter(F.unix_micros("timestamp") - F.unix_micros("earlier") <= minutes * 60_000_000)
    return keyed.join(repeated, ["content", "timestamp"]).select("record_id", "earlier")
