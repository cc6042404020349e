"""Set operators with bag semantics made explicit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Positional union without duplicates (SQL ``UNION``)."""
    return left.union(right).distinct()


def require_same_rows(forms: dict[str, DataFrame]) -> None:
    """Fail unless all DataFrames hold the same rows, equally often, in any order.

    Compares row counts and summed row hashes, so only two numbers per form reach the driver.
    """
    seen = {
        name: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())
        for name, df in forms.items()
    }
    if len(set(seen.values())) > 1:
        raise ValueError(f"forms that should hold the same rows differ (rows, sum of hashes): {seen}")


def remove_values(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop every left row whose ``columns`` equal some right row, keeping duplicates of the rest.

    Unlike ``subtract`` (which also de-duplicates) and ``exceptAll`` (which removes one
    occurrence per right row), this removes all occurrences and keeps the multiplicity of
    what remains.  NULLs compare equal to NULLs.
    """
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right.select(*columns).distinct(), cond, "left_anti")


def count_differences(left: DataFrame, right: DataFrame, columns: Sequence[str], left_name: str, right_name: str) -> DataFrame:
    """The rows that one side holds more often than the other, with how often each holds them.

    Both sides are counted in one aggregation, so a row repeated a million times is shuffled once per
    task.  NULLs compare equal to NULLs.
    """
    sides = left.select(*columns, F.lit(1).alias("__in_left")).union(right.select(*columns, F.lit(0)))
    counts = sides.groupBy(*columns).agg(
        F.count_if(F.col("__in_left") == 1).alias(left_name), F.count_if(F.col("__in_left") == 0).alias(right_name)
    )
    return counts.where(F.col(left_name) != F.col(right_name))
