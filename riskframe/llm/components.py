"""Connected components of a link table, by alternating star contraction on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import stage


def star(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or its smaller) neighbours at its smallest neighbour.

    Input and output rows are (``a``, ``b``) with ``a`` above ``b``. Minima are
    combined before the shuffle, and no node's neighbours meet in one task.
    """
    both = links.select("a", "b")
    if large:
        both = both.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    linked = both.join(least, "a")
    if large:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (``a``, ``b``): every linked node except the smallest of its component, and that smallest node.

    ``links`` holds pairs of nodes in either order; nulls and self-links are
    ignored. Each round is written to the shared work folder.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") > F.col("b")).alias("c"))
                  .filter("c IS NOT NULL AND a > b").drop("c").distinct(), "links")
    state = None
    while True:
        links = stage(star(star(links, large=True), large=False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
