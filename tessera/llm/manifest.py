"""A Merkle manifest of a dataset: one root for all rows, and for each row a witness that leads to it.

Each group's rows (say, a source's documents) form a tree in which every three consecutive nodes become
one; the groups' roots form another.  Rows are appended in order.  As soon as three neighbours are
complete, the witnesses of everything below them grow by their siblings, so a witness is finished with
the last node it needs.  Trees are built in aligned blocks, in parallel; the blocks' roots are then
appended to the tree above like rows, and their witnesses extend those of their rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored

ARITY = 3
BLOCK_LEVELS = 6
BLOCK = ARITY**BLOCK_LEVELS  # nodes that one task appends at a time
WITNESS = "array<struct<left:binary,right:binary>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row's values: ``-`` for NULL, else the value's UTF-8 length, a colon and the value."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class GrowingTree:
    """A tree that takes nodes at its right edge and keeps a witness for each, as far as it is known."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[bytes, bytes]]] = []
        self.open: list[list[tuple[bytes, int]]] = [[]]  # per level, the waiting nodes and the first leaf below each

    def append(self, digest: bytes) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: bytes, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first))
        if len(self.open[level]) == ARITY:
            self._join(level)

    def _join(self, level: int) -> None:
        """Make the waiting nodes of a level one, and tell the leaves below them their siblings."""
        run, self.open[level] = self.open[level], []
        digests = [d for d, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for k, (_, first) in enumerate(run):
            step = b"".join(digests[:k]), b"".join(digests[k + 1 :])
            for leaf in range(first, ends[k]):
                self.witnesses[leaf].append(step)
        text = "".join(d.hex() for d in digests)
        self._add(level + 1, hashlib.sha256(text.encode()).digest(), run[0][1])

    def close(self, levels: int) -> bytes:
        """Complete all runs below ``levels`` as they are; returns the root at that level."""
        for level in range(levels):
            if self.open[level]:
                self._join(level)
        return self.open[levels][0][0]


def levels_of(nodes: int) -> int:
    """How often ``nodes`` must be joined to leave one."""
    levels = 0
    while nodes > ARITY**levels:
        levels += 1
    return levels


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``tree`` (a number per group), ``place`` (0, 1, ... in the group) and ``size`` (of the group).

    The rows are sorted in ranges, so a group with most rows is spread over many tasks; only each
    range's counts per group are then added up.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranges = stored(ranges.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "manifest-order")
    counts = ranges.groupBy(F.col(group).alias("of"), F.col("part").alias("in_part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy("of")
    before = every.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "of", "in_part", F.min("first").over(every).alias("tree"), F.sum("n").over(every).alias("size"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
    )
    joined = ranges.join(counts, ranges[group].eqNullSafe(counts["of"]) & (ranges["part"] == counts["in_part"]))
    return joined.select(*rows.columns, "tree", (F.col("at") + F.col("shift")).alias("place"), "size")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Append each block's nodes; every node gets its witness within the block and the block's root.

    ``nodes`` has ``tree, place, size, digest`` and ``row``, which is carried along.
    """

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = GrowingTree()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        root = tree.close(min(levels_of(block["size"][0].as_py()), BLOCK_LEVELS))
        steps = [step for witness in tree.witnesses for step in witness]
        cuts = [0]
        for witness in tree.witnesses:
            cuts.append(cuts[-1] + len(witness))
        pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.binary()) for k in (0, 1)], ["left", "right"])
        made = block.select(["tree", "block", "size", "row"])
        made = made.append_column("witness", pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pairs))
        return made.append_column("root", pa.array([root] * block.num_rows, pa.binary()))

    kind = nodes.schema["row"].dataType.simpleString()
    dealt = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    return dealt.groupBy("tree", "block").applyInArrow(
        build, f"tree long, block long, size long, row {kind}, witness {WITNESS}, root binary"
    )


def grown(nodes: DataFrame) -> DataFrame:
    """``tree, row, witness, root``: all trees built to their roots, block upon block."""
    below = stored(_blocks(nodes), "manifest-blocks")
    tall = F.col("size") > BLOCK
    if below.where(tall).isEmpty():
        return below.select("tree", "row", "witness", "root")
    roots = below.where(tall).groupBy("tree", "block").agg(F.first("root").alias("digest"), F.ceil(F.first("size") / BLOCK).alias("size"))
    above = grown(roots.select("tree", F.col("block").alias("place"), "size", "digest", F.struct("block").alias("row")))
    above = above.select("tree", F.col("row.block").alias("block"), F.col("witness").alias("more"), F.col("root").alias("top"))
    return below.join(above, ["tree", "block"], "left").select(
        "tree", "row", F.when(F.col("more").isNull(), F.col("witness")).otherwise(F.concat("witness", "more")).alias("witness"),
        F.coalesce("top", "root").alias("root"),
    )


def with_witnesses(rows: DataFrame, group: str, order: Sequence[str], digest: str) -> DataFrame:
    """Add ``witness``, ``subroot`` (of the row's group) and ``root`` (of all rows) to every row.

    ``digest`` names the column that holds a row's SHA-256 in lower-case hex.  Rows of a group are
    taken by ``order``, ties by digest, and groups by ``group``; NULL comes first.  Repeated rows are leaves
    of their own.  A group or a table of one row has that row's digest as its root.  No rows give no rows.
    """
    columns = [F.col(c) for c in rows.columns]
    leaves = numbered(rows.select(*order, group, F.unhex(digest).alias("digest"), F.struct(*columns).alias("row")).select(
        F.struct(*order).alias("sort"), F.col(group).alias("group"), "digest", "row"
    ), "group", ["sort", "digest"])
    trees = stored(grown(leaves.select("tree", "place", "size", "digest", F.struct("group", "row").alias("row"))), "manifest-trees")
    roots = trees.groupBy(F.col("tree").alias("below")).agg(F.first("row.group").alias("group"), F.first("root").alias("digest"))
    above = numbered(roots.withColumn("all", F.lit(0)), "all", ["group"]).withColumn("row", F.struct("below"))
    above = grown(above.select(F.lit(0).cast("long").alias("tree"), "place", "size", "digest", "row")).select(
        F.col("row.below").alias("tree"), F.col("witness").alias("more"), F.col("root").alias("top")
    )
    return trees.join(above, "tree").select(
        "row.row.*", F.concat("witness", "more").alias("witness"), hex_text("root").alias("subroot"), hex_text("top").alias("root")
    )


def hex_text(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def root_from(digest: Column | str, witness: Column | str) -> Column:
    """The root that a row's digest leads to along a witness."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(witness, start, lambda node, s: F.sha2(F.concat(hex_text(s["left"]), node, hex_text(s["right"])), 256))


def witness_digest(witness: Column | str) -> Column:
    """SHA-256 of all siblings of a witness in hex, from the row up to the root."""
    return F.sha2(F.concat_ws("", F.transform(witness, lambda s: F.concat(hex_text(s["left"]), hex_text(s["right"])))), 256)
