"""Sorting, top-k and rank operators.

Top-k always pairs ``orderBy`` with ``limit`` so Spark plans ``TakeOrderedAndProject``: each
task keeps only its best k rows and the final merge sees k rows per task, never a full sort.
Tie-breaking columns are appended so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a top-k report; ``k = 1`` is an arg-max)."""
    return df.orderBy(*order).limit(k)


def dense_ranks(
    df: DataFrame,
    partition: Sequence[str],
    measure: str,
    desc_name: str = "rank_desc",
    asc_name: str = "rank_asc",
) -> DataFrame:
    """Gap-free ranks of ``measure`` within each partition, descending and ascending.

    Both windows share one partitioning, so Spark shuffles once and sorts twice.
    """
    base = Window.partitionBy(*partition)
    return df.withColumns(
        {
            desc_name: F.dense_rank().over(base.orderBy(F.col(measure).desc())),
            asc_name: F.dense_rank().over(base.orderBy(F.col(measure).asc())),
        }
    )


def nth_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """All rows at dense rank ``n`` of each group (ties share the rank)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("__rank", F.dense_rank().over(w)).where(F.col("__rank") == n).drop("__rank")
