"""Byte-balanced shards by Karmarkar-Karp differencing, with equal texts kept together.

Differencing starts from one partial partition per group of equal texts and keeps merging the
two partial partitions with the largest spread, the fullest part of one with the emptiest part
of the other.  Here the groups are first differenced in hash buckets of bounded size, one task
each; every bucket is then itself a partial partition, and a last round differences the buckets.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import groups_for, stored, text_of
from tessera.sources.readers import read_source


def difference(parts: np.ndarray) -> np.ndarray:
    """Place partial partitions so that the total of every shard comes out nearly equal.

    ``parts`` has a row per partial partition and a column per part, holding sizes.  The result
    has the same shape and gives the shard of each part; a row never uses a shard twice.
    """
    count, k = parts.shape
    if count == 0:
        return np.zeros((0, k), np.int32)
    order = np.argsort(-parts, axis=1, kind="stable")
    sums = [list(map(int, row)) for row in np.take_along_axis(parts, order, axis=1)]
    heap = [(row[-1] - row[0], i) for i, row in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = [x + y for x, y in zip(sums[a], reversed(sums[b]))]
        turn = sorted(range(k), key=lambda j: -total[j])
        merged = [total[j] for j in turn]
        sums[a] = sums[b] = None
        heapq.heappush(heap, (merged[-1] - merged[0], len(sums)))
        sums.append(merged)
        merges.append((a, b, turn))
    shard_of = [None] * len(sums)
    shard_of[-1] = list(range(k))
    for node in range(len(merges) - 1, -1, -1):
        a, b, turn = merges[node]
        mine = shard_of[count + node]
        first, second = [0] * k, [0] * k
        for j, slot in enumerate(turn):
            first[slot] = second[k - 1 - slot] = mine[j]
        shard_of[a], shard_of[b], shard_of[count + node] = first, second, None
    placed = np.zeros((count, k), np.int32)
    np.put_along_axis(placed, order, np.array(shard_of[:count], np.int32), axis=1)
    return placed


def balanced_shards(
    docs: DataFrame,
    shards: int = 8,
    groups_per_bucket: int = 20_000,
    rows_per_block: int = 100_000,
) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is its UTF-8 length plus one; a NULL text counts as empty.  Documents with
    equal texts share a shard, so a text that fills more than a shard's share stays whole there.
    Returns ``doc_id, size, text_crc32, shard, slot``; slots count from 0 without gaps within a
    shard.  Repeated rows get slots of their own, and an empty table gives no rows.
    """
    text = text_of()
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("same"),
        ),
        "shard-rows",
    )
    count = rows.count()
    buckets = groups_for(count, groups_per_bucket)

    def spread_groups(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("same", ignore_index=True)
        sizes = np.zeros((len(group), shards), np.int64)
        sizes[:, 0] = group["size"]
        group["part"] = difference(sizes)[:, 0]
        return group

    def spread_buckets(group: pd.DataFrame) -> pd.DataFrame:
        table = group.pivot_table(index="bucket", columns="part", values="size", aggfunc="sum", fill_value=0)
        table = table.reindex(columns=range(shards), fill_value=0).sort_index()
        placed = difference(table.to_numpy(np.int64))
        return pd.DataFrame({
            "bucket": np.repeat(table.index.to_numpy(), shards),
            "part": np.tile(np.arange(shards), len(table)),
            "shard": placed.ravel(),
        })

    groups = stored(
        rows.groupBy("same").agg(F.sum("size").alias("size"))
        .withColumn("bucket", F.pmod("same", F.lit(buckets)))
        .groupBy("bucket").applyInPandas(spread_groups, "same long, size long, bucket long, part int"),
        "shard-groups",
    )
    places = (
        groups.groupBy("bucket", "part").agg(F.sum("size").alias("size"))
        .groupBy(F.lit(0).alias("all")).applyInPandas(spread_buckets, "bucket long, part int, shard int")
    )
    placed = stored(
        rows.join(groups.select("same", "bucket", "part"), "same").join(places, ["bucket", "part"])
        .select("doc_id", "size", "text_crc32", "shard")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(groups_for(count, rows_per_block)))),
        "shard-places",
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("rank", F.row_number().over(within)).join(starts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight byte-balanced shards over the whole document table, equal texts together."""
    placed = balanced_shards(read_source(spark, source_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
