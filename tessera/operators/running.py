"""Running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_path
from tessera.sources.writers import stored


def with_total_below(df: DataFrame, by: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows whose ``by`` is lower than this row's.

    Rows with equal ``by`` get the same total; those with a NULL get NULL.  Values are summed per
    ``by``, dealt into ranges, added up within each range, and set off by the totals of the ranges
    before it.  Only those, one per partition, meet in a single task.
    """
    per = df.where(F.col(by).isNotNull()).groupBy(F.col(by).alias("__by")).agg(F.sum(value).alias("__sum"))
    ranged = per.repartitionByRange("__by").withColumn("__range", F.spark_partition_id())
    ranged = stored(ranged, fresh_path(df.sparkSession, "running"))
    ranges = ranged.groupBy(F.col("__range").alias("__of")).agg(F.sum("__sum").alias("__all"))
    before = Window.orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("__of", F.coalesce(F.sum("__all").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__range").orderBy("__by").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("__offset") + F.coalesce("__within", F.lit(0))
    totals = ranged.withColumn("__within", F.sum("__sum").over(within)).join(offsets, F.col("__range") == F.col("__of"))
    return df.join(totals.select("__by", total.alias(name)), F.col(by) == F.col("__by"), "left").drop("__by")
