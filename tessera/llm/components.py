"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def _hang_on_lowest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the lowest node among them and itself.

    With ``smaller_only`` a node moves itself and its smaller neighbours, otherwise its larger ones.
    Edges are ``a, b``; the result's edges have ``a > b``.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    near = down if smaller_only else down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = near.join(lowest, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    else:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Label every node of the edges ``a, b`` with the lowest node it is connected to.

    Each round hangs larger, then smaller neighbours on the lowest node near them; the number of
    rounds grows with the logarithm of the longest path.  Only counts reach the driver, and each
    round's edges are written to the shared folder.  Returns ``node, label``.
    """
    seen = None
    while True:
        edges = stored(_hang_on_lowest(_hang_on_lowest(edges, False), True), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
