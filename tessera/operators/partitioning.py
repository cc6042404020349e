"""Partitioning helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tessera.session import persisted

__all__ = ["persisted", "repartition_by_keys", "spread"]


def repartition_by_keys(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition so that equal keys share a partition (before partitioned writes or
    repeated aggregation on the same keys, which can then reuse the partitioning)."""
    if partitions is None:
        return df.repartition(*keys)
    return df.repartition(partitions, *keys)


# Session setting: into how many partitions raw text is dealt before it is parsed.
PARSE_PARTITIONS = "spark.tessera.parse.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` out evenly before CPU-heavy parsing, if the session asks for it.

    Set :data:`PARSE_PARTITIONS` when a table is a few files that cannot be split, which would
    otherwise be parsed on as many cores.  Without the setting ``df`` is returned as it is, so large
    tables are never shuffled for this.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
