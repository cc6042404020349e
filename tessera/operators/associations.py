"""How strongly categorical columns depend on each other."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cramér's V of every pair of ``columns``: ``column_a, column_b, n, strength``.

    0 means that one value says nothing about the other, 1 that the column with fewer values follows
    from the other.  Only rows with both values count, ``n`` of them; without any, or if a column has a
    single value there, the strength is NULL.  All pairs are counted in one pass over the rows, and
    only combinations of values with their counts are shuffled.
    """
    pairs = list(itertools.combinations(sorted(columns), 2))
    each = [
        F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
            F.col(a).cast("string").alias("value_a"), F.col(b).cast("string").alias("value_b"),
        )
        for a, b in pairs
    ]
    pair = ["column_a", "column_b"]
    both = df.select(F.inline(F.array(*each))).where("value_a IS NOT NULL AND value_b IS NOT NULL")
    seen = both.groupBy(*pair, "value_a", "value_b").agg(F.count("*").alias("seen"))
    totals = seen.groupBy(*pair).agg(
        F.sum("seen").alias("n"),
        F.count_distinct("value_a").alias("values_a"),
        F.count_distinct("value_b").alias("values_b"),
    )
    of = lambda value: F.sum("seen").over(Window.partitionBy(*pair, value))
    expected = seen.withColumns({"of_a": of("value_a"), "of_b": of("value_b")}).join(F.broadcast(totals), pair)
    expected = expected.withColumn("expected", F.col("of_a") * (F.col("of_b") / F.col("n")))
    # A combination that never occurs adds what was expected of it.
    unseen = F.when(F.count("*") < F.any_value("values_a") * F.any_value("values_b"), F.any_value("n") - F.sum("expected"))
    departure = F.sum((F.col("seen") - F.col("expected")) ** 2 / F.col("expected")) + F.coalesce(unseen, F.lit(0.0))
    fewest = F.least(F.any_value("values_a"), F.any_value("values_b"))
    share = F.greatest(departure, F.lit(0.0)) / (F.any_value("n") * (fewest - 1))
    strength = F.when(fewest > 1, F.least(F.sqrt(share), F.lit(1.0)))
    found = expected.groupBy(*pair).agg(F.any_value("n").alias("n"), strength.alias("strength"))
    names = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b")) for a, b in pairs]
    every = df.sparkSession.range(1).select(F.inline(F.array(*names)))
    return every.join(found, pair, "left").select(*pair, F.coalesce("n", F.lit(0).cast("long")).alias("n"), "strength")
