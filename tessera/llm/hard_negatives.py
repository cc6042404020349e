"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Rows are found with a tree of split points.  Every row belongs to the split point nearest to it, on two
levels, and each split point keeps the range of its distances to the rows below each of its siblings.
A search for scores within a window is one for distances within a ring around the anchor; a subtree is
left out if some range shows that it cannot reach into the ring.  What remains is compared exactly.

Inner products become distances by giving every row one more component that makes all rows equally
long.  Components are whole numbers, so scores are exact while they stay below 2^53 / 4096.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import groups_for, stored

SAMPLE_ROWS = 4096  # split points are picked from about this many rows; all rows are indexed
LEAF_ROWS, MOST_BRANCHES = 1500, 16
PAGE_ROWS, REQUESTS = 4096, 20_000  # how many rows and requests meet in one task at a time
INFINITE = float("inf")


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of rows with an id, a label and finite components only.

    Components become ``floor(scale * x)``; shorter vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < INFINITE, F.lit(False)))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    width = known.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))
    return known.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.concat(whole, zeros).alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def scattered(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` points, each as far as possible from those before it; repeated if there are fewer."""
    chosen = [0]
    gap = np.full(len(points), INFINITE)
    while len(chosen) < count:
        gap = np.minimum(gap, np.square(points - points[chosen[-1]]).sum(1))
        chosen.append(int(np.argmax(gap)))
    return points[chosen]


@dataclass
class SplitTree:
    """Split points on two levels, ``tops[i]`` and ``inner[i, j]``, and what they know of their siblings.

    ``top_reach[i, j]`` is the range of distances from ``tops[i]`` to the rows below ``tops[j]``, and
    ``inner_reach[k, i, j]`` the same among the split points below ``tops[k]``.
    """

    longest: float  # squared length that every row is brought to
    tops: np.ndarray
    inner: np.ndarray
    top_reach: np.ndarray | None = None
    inner_reach: np.ndarray | None = None

    @classmethod
    def from_sample(cls, sample: np.ndarray, longest: float, branches: int) -> SplitTree:
        tree = cls(longest, np.zeros(0), np.zeros(0))
        sample = tree.lengthened(sample)
        tree.tops = scattered(sample, branches)
        near = np.argmax(sample @ tree.tops.T, axis=1)
        own = [sample[near == k] if (near == k).any() else tree.tops[k : k + 1] for k in range(branches)]
        tree.inner = np.stack([scattered(points, branches) for points in own])
        return tree

    def lengthened(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - np.square(rows).sum(1), 0))
        return np.concatenate([rows, rest[:, None]], axis=1)

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Each row's leaf: the nearest split point, then the nearest one below it."""
        rows = self.lengthened(rows)
        top = np.argmax(rows @ self.tops.T, axis=1)
        low = np.zeros(len(rows), np.int64)
        for k in np.unique(top):
            own = top == k
            low[own] = np.argmax(rows[own] @ self.inner[k].T, axis=1)
        return top * len(self.tops) + low

    def reaches(self, rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Least and greatest distances between split points and rows below their siblings.

        A flat table: first ``top_reach``, then ``inner_reach``.
        """
        b = len(self.tops)
        found = np.stack([np.full(b * b + b**3, INFINITE), np.full(b * b + b**3, -INFINITE)])
        rows = self.lengthened(rows)
        for leaf in np.unique(leaves):
            own, (k, j) = rows[leaves == leaf], divmod(int(leaf), b)
            for points, cells in ((self.tops, np.arange(b) * b + k), (self.inner[k], b * b + k * b * b + np.arange(b) * b + j)):
                far = np.sqrt(np.maximum(2 * self.longest - 2 * own @ points.T, 0))
                found[0, cells] = np.minimum(found[0, cells], far.min(0))
                found[1, cells] = np.maximum(found[1, cells], far.max(0))
        return found

    def leaves_within(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold rows with scores from ``low`` to ``high``: a flag per anchor and leaf."""
        b, width = len(self.tops), self.tops.shape[1] - 1
        squares = np.square(anchors).sum(1) + self.longest
        slack = 1e-6 * (1 + math.sqrt(self.longest)) + 1e-6 * np.sqrt(squares)
        nearest = np.sqrt(np.maximum(squares - 2 * high, 0)) - slack
        furthest = np.sqrt(np.maximum(squares - 2 * low, 0)) + slack

        def open_to(points: np.ndarray, reach: np.ndarray, some: np.ndarray) -> np.ndarray:
            to = np.sqrt(np.maximum(squares[some, None] - 2 * anchors[some] @ points[:, :width].T, 0))[:, :, None]
            least = np.maximum(reach[..., 0] - to, to - reach[..., 1])
            return ((least <= furthest[some, None, None]) & (to + reach[..., 1] >= nearest[some, None, None])).all(1)

        every = np.arange(len(anchors))
        tops = open_to(self.tops, self.top_reach, every)
        flags = np.zeros((len(anchors), b, b), bool)
        for k in range(b):
            some = np.flatnonzero(tops[:, k])
            if len(some):
                flags[some, k] = open_to(self.inner[k], self.inner_reach[k], some)
        return flags.reshape(len(anchors), b * b)


@dataclass
class Index:
    """All rows by leaf and page, with the tree over them.  ``pages[leaf]`` bounds what a task reads."""

    rows: DataFrame
    tree: SplitTree
    pages: list[int]


def build_index(rows: DataFrame) -> Index:
    """Index every row of :func:`usable_rows`; only split points come from a sample."""
    count, longest = rows.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    picked = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).limit(2 * SAMPLE_ROWS)
    sample = _matrix(picked.select("vector").toArrow()["vector"]) if count else np.zeros((1, 0))
    if not len(sample):
        sample = _matrix(rows.select("vector").limit(1).toArrow()["vector"])
    branches = min(max(1, math.ceil(math.sqrt(count / LEAF_ROWS))), MOST_BRANCHES)
    tree = SplitTree.from_sample(sample, longest or 0.0, branches)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.place(_matrix(batch.column(2))))], [*batch.schema.names, "leaf"])

    placed = stored(rows.mapInArrow(place, "vec_id long, label long, vector array<double>, leaf long"), "negatives-placed")

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                low, high = tree.reaches(_matrix(batch.column(0)), batch.column(1).to_numpy())
                cells = np.flatnonzero(high >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(low[cells]), pa.array(high[cells])], ["cell", "low", "high"])

    ranges = placed.select("vector", "leaf").mapInArrow(reach, "cell long, low double, high double")
    table = np.tile([INFINITE, -INFINITE], (branches**2 + branches**3, 1))
    for r in ranges.groupBy("cell").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        table[r.cell] = r.low, r.high
    tree.top_reach = table[: branches**2].reshape(branches, branches, 2)
    tree.inner_reach = table[branches**2 :].reshape(branches, branches, branches, 2)
    sizes = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}
    return Index(placed, tree, [groups_for(sizes.get(k, 0), PAGE_ROWS) for k in range(branches**2)])


def search(index: Index, requests: DataFrame, same_label: bool, most: int, leaves: Column | None = None) -> DataFrame:
    """The ``most`` best rows for each request: ``anchor_id, positive_id, found_id, score, place``.

    ``requests`` has ``anchor_id, positive_id, label, low, high, vector``: wanted are rows of the same (or
    any other) label whose score times 100 lies from ``low`` to ``high``, the highest first, ties by id.
    The tree decides which leaves a request visits, unless ``leaves`` names them.
    """
    tree, pages = index.tree, F.array(*[F.lit(p) for p in index.pages])
    names = ["anchor_id", "positive_id", "label", "low", "high", "vector"]
    requests = requests.select(*names, *([leaves.alias("leaves")] if leaves is not None else []))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                few = batch.slice(start, 1000)
                low, high = (few.column(k).to_numpy() / 100 for k in (3, 4))
                flags = tree.leaves_within(_matrix(few.column(5)), low, high)
                cuts = np.concatenate([[0], np.cumsum(flags.sum(1))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.nonzero(flags)[1]))
                yield pa.RecordBatch.from_arrays([*few.columns, lists], [*names, "leaves"])

    if leaves is None:
        kinds = "anchor_id long, positive_id long, label long, low double, high double, vector array<double>, leaves array<long>"
        requests = requests.mapInArrow(choose, kinds)
    requests = stored(requests, "negatives-requests")
    slabs = groups_for(requests.count(), REQUESTS)

    def page_count(leaf: Column) -> Column:
        return F.get(pages, leaf.cast("int"))

    asked = requests.select(*names, F.explode("leaves").alias("leaf")).select(
        "*", F.explode(F.sequence(F.lit(0), page_count(F.col("leaf")) - 1)).alias("page"), F.pmod(F.xxhash64("anchor_id"), F.lit(slabs)).alias("slab")
    )
    rows = index.rows.withColumn("page", F.pmod(F.xxhash64("vec_id"), page_count(F.col("leaf"))).cast("int")).withColumn(
        "slab", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slabs - 1).cast("long")))
    )

    def compare(page: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 4]
        if page.num_rows and wanted.num_rows:
            page = page.sort_by("vec_id")
            ids, labels, vectors = page["vec_id"].to_numpy(), page["label"].to_numpy(), _matrix(page["vector"]).T
            order = np.arange(len(ids))
            for start in range(0, wanted.num_rows, 500):
                few = wanted.slice(start, 500)
                anchor, label, low, high = (few[c].to_numpy()[:, None] for c in ("anchor_id", "label", "low", "high"))
                score = _matrix(few["vector"]) @ vectors
                fits = ((labels == label) == same_label) & (ids != anchor) & (100 * score >= low) & (100 * score <= high)
                rank = np.where(fits, score * len(ids) - order, -INFINITE)
                best = np.argpartition(-rank, min(most, len(ids)) - 1, axis=1)[:, :most]
                request, column = np.nonzero(np.take_along_axis(fits, best, axis=1))
                at = best[request, column]
                positive = few["positive_id"].to_numpy()
                found.append([anchor[request, 0], positive[request], ids[at], score[request, at].astype(np.int64)])
        return pa.table({c: pa.array(np.concatenate(x)) for c, x in zip(("anchor_id", "positive_id", "found_id", "score"), zip(*found))})

    keys = ["leaf", "page", "slab"]
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    met = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "anchor_id long, positive_id long, found_id long, score long")
    return met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)


def mine_negatives(
    rows: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window.

    ``rows`` has ``vec_id, label, embedding``; ``anchors`` is a condition on ``vec_id``.  A row scores by its
    inner product with the anchor.  Positives are the anchor's best other rows of its label; negatives
    score from ``window[0]`` to ``window[1]`` percent of the positive.  Ties go to the lower ``vec_id``.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id or a label, and those with a missing or infinite component, take no part.  Rows
    that share an id are not told apart from the anchor of that id.
    """
    usable = stored(usable_rows(rows, scale), "negatives-rows")
    index = build_index(usable)
    own = index.rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector", "leaf").dropDuplicates(["anchor_id"])
    own = stored(own, "negatives-anchors")
    open_window = own.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(-INFINITE).alias("low"), F.lit(INFINITE).alias("high"))
    # The anchor's own leaf shows which score the last positive has at least.
    near = search(index, open_window, True, positives, F.array("leaf")).where(F.col("place") == positives)
    bounds = near.select("anchor_id", (F.col("score") * 100.0).alias("bound"))
    bounded = open_window.drop("low").join(bounds, "anchor_id", "left").withColumn("low", F.coalesce("bound", F.lit(-INFINITE)))
    best = stored(search(index, bounded, True, positives), "negatives-positives").select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    low, high = (F.col("positive_score").cast("double") * share for share in window)
    wanted = best.join(own, "anchor_id").select("anchor_id", "positive_id", "label", low.alias("low"), high.alias("high"), "vector")
    return search(index, wanted, False, negatives).join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
