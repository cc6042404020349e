"""Aggregation operators.

All of them are ordinary ``groupBy`` aggregations, which Spark executes as a partial
(map-side) aggregate, one shuffle on the grouping keys and a final aggregate.  A hot key
therefore costs one pre-combined row per map task, not one row per input row.

The list-valued operators pre-aggregate ``(key, value)`` pairs to counts before building any
list, so a key that owns a third of the rows ships only its distinct values through the
shuffle.  The final list still holds every occurrence (the result asks for it), built inside
one row by ``array_repeat``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_count(
    df: DataFrame,
    keys: Sequence[str],
    by_count: bool = False,
    count_name: str = "count",
) -> DataFrame:
    """Rows per key.  Ordered by the keys, or by count descending then keys when ``by_count``."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    if by_count:
        return out.orderBy(F.col(count_name).desc(), *[F.col(k).asc() for k in keys])
    return out.orderBy(*[F.col(k).asc() for k in keys])


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    names: Sequence[str] = ("min", "max", "avg", "count"),
) -> DataFrame:
    """Minimum, maximum, mean and non-NULL count of ``value`` per key, in one pass."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.min(v).alias(names[0]),
        F.max(v).alias(names[1]),
        F.avg(v).alias(names[2]),
        F.count(v).alias(names[3]),
    )


def group_sums(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sum of each value column per key, as ``bigint`` for integer inputs."""
    return df.groupBy(*keys).agg(*[F.sum(F.col(v)).alias(v) for v in values])


def collect_sorted(df: DataFrame, key: str, value: str, list_name: str) -> DataFrame:
    """Every non-NULL ``value`` per ``key``, duplicates kept, sorted ascending (binary order).

    Pairs are counted first, so only distinct ``(key, value)`` pairs are shuffled; the list is
    expanded from the counts afterwards.
    """
    pairs = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return pairs.groupBy(key).agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("__n").alias("n")))),
                lambda x: F.array_repeat(x["v"], x["n"].cast("int")),
            )
        ).alias(list_name)
    )


def value_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value, n)`` occurrence counts: the scalable long form of :func:`collect_sorted`."""
    return df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))


def pivot_on(
    df: DataFrame,
    group: str,
    pivot_col: str,
    values: Sequence[str],
    measure: str,
    how: str = "avg",
) -> DataFrame:
    """Cross-tab with one column per listed pivot value (in list order).

    The value list is required: discovering it would cost an extra job over the data.
    Cells with no rows are NULL.  ``how`` is ``avg`` or ``sum``.
    """
    fn = {"avg": F.avg, "mean": F.avg, "sum": F.sum}[how]
    out = df.groupBy(group).pivot(pivot_col, list(values)).agg(fn(F.col(measure)).cast("double"))
    return out.select(group, *[F.col(f"`{v}`") for v in values])


def keys_occurring_more_than(
    df: DataFrame, key: str, times: int = 1, count_name: str = "count"
) -> DataFrame:
    """Non-NULL keys with more than ``times`` rows, with their row counts (``HAVING``)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > times)
    )


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values of a column, as one row."""
    return df.agg(F.count_distinct(F.col(column)).alias(name))
