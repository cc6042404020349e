"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is the multiset of its five-word shingles.  Each shingle carries Poisson processes over
nested weight intervals (0,1], (1,2], (2,4], (4,8], ...; a shingle that occurs w times keeps the
points whose weight lies in (0,w].  Each register keeps the earliest point it is dealt, so two
registers agree with the probability of the weighted Jaccard similarity.  Registers are banded into
buckets, candidates are verified on the texts' real multisets, and links are joined into classes.

Buckets miss a few links.  An exact search finds those between the classes: near-duplicates share so
many shingles that they have one in common among the rarest of each.  All texts with such a shingle
are compared, a bounded block of them with another at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import slices, stored, string_bytes, text_of, with_matches
from tessera.llm.components import connected
from tessera.llm.shingles import counted_shingles, mix, text_order
from tessera.sources.readers import read_source

_ODD = 0xD1342543DE82EF95
_STEP = np.uint64(_ODD)
PAIRED = 7  # texts with the same rare shingle up to which they are compared pair by pair, not in blocks
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 2000  # about how much of a group is compared with as much at once


def signatures(values: np.ndarray, offsets: np.ndarray, registers: int = 64, words: int = 5) -> np.ndarray:
    """A row of ``registers`` arrival times per text; texts without words have only infinities."""
    return arrivals(*counted_shingles(values, offsets, words), len(offsets) - 1, registers)


def arrivals(shingles: np.ndarray, text: np.ndarray, counts: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """The signatures of ``rows`` texts from their counted shingles."""
    weight = np.bincount(text, counts, rows)
    # One process per shingle and weight interval that (0, count] reaches into.
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(shingles)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed = mix(shingles[item] + level.astype(np.uint64) * _STEP)
    owner, most = text[item], counts[item]
    out = np.full(rows * registers, np.inf)
    # Points after the horizon matter only to registers that are still empty; those texts, few of
    # them, are run again with a later horizon.
    horizon, open_ = np.log(registers) + 4.0, weight > 0
    while open_.any():
        out.reshape(rows, registers)[open_] = np.inf
        live = np.flatnonzero(open_[owner])
        limit = horizon / np.maximum(weight, 1)
        time, turn = np.zeros(len(live)), 0
        while len(live):
            turn += 1
            draw = mix(seed[live] + np.uint64(turn * _ODD % 2**64))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / (registers * width[live])
            here = time <= limit[owner[live]]
            live, time = live[here], time[here]
            mark = mix(draw[here] ^ _STEP)
            place = low[live] + ((mark >> np.uint64(16)).astype(np.float64) + 0.5) * 2.0**-48 * width[live]
            inside = place <= most[live]
            register = (mark & np.uint64(0xFFFF)).astype(np.int64)[inside] % registers
            np.minimum.at(out, owner[live][inside] * registers + register, time[inside])
        open_ = open_ & np.isinf(out.reshape(rows, registers)).any(axis=1)
        horizon *= 2
    return out.reshape(rows, registers)


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key per band: equal for texts whose registers of that band all agree."""
    bits = rows.view(np.uint64).reshape(len(rows), bands, -1)
    key = np.arange(bands, dtype=np.uint64) * _STEP + np.zeros((len(rows), 1), np.uint64)
    for k in range(bits.shape[2]):
        key = mix(key + bits[:, :, k] * np.uint64(3))
    return key.view(np.int64)


def occurrences(hashes: np.ndarray, text: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a shingle and its text, by text, shingle and turn.

    The first, second, ... occurrence in a text are different shingles, so that texts share as many
    of them as their multisets overlap.
    """
    item = np.repeat(np.arange(len(counts)), counts)
    turn = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(hashes[item] + turn.astype(np.uint64) * _STEP).view(np.int64), text[item]


def least_shared(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many of its ``size`` shingles a text shares with any near-duplicate, at least."""
    return np.ceil(size * similarity - 1e-6).astype(np.int64)


def banded(docs: DataFrame, registers: int, bands: int, words: int, similarity: float) -> DataFrame:
    """``doc_id``, the text's digest ``node``, its keys ``buckets``, ``lowest`` shingles and ``enough``.

    Near-duplicates have ``enough`` of both texts' ``lowest`` shingles in common.  Those are the first by
    hash: as many as may differ, and a sixteenth of the text more, so that one common passage is not enough.
    A text without words has no keys and no shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2_000_000):
                counted = counted_shingles(*string_bytes(part.column(2)), words)
                rows = arrivals(*counted, len(part), registers)
                some = np.isfinite(rows[:, 0])
                bounds = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
                keys = pa.ListArray.from_arrays(pa.array(bounds), pa.array(band_keys(rows, bands)[some].ravel()))
                shingle, text = occurrences(*counted)
                size = np.bincount(text, minlength=len(part))
                needed = least_shared(size, similarity)
                taken = np.minimum(size - needed + 1 + size // 16, size)
                first = np.arange(len(text)) - (np.cumsum(size) - size)[text] < taken[text]
                bounds = np.concatenate([[0], np.cumsum(taken)]).astype(np.int32)
                lowest = pa.ListArray.from_arrays(pa.array(bounds), pa.array(shingle[first]))
                # The other text may be shorter, and then has fewer.
                enough = pa.array(1 + needed // 16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), keys, lowest, enough], ["doc_id", "node", "buckets", "lowest", "enough"]
                )

    own = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("node"), "text")
    return own.mapInArrow(run, "doc_id long, node binary, buckets array<long>, lowest array<long>, enough long")


def multiset_similarity(a: pa.Array, b: pa.Array, words: int) -> np.ndarray:
    """Shared over combined shingle occurrences of each pair of texts."""
    sides = [counted_shingles(*string_bytes(x), words) for x in (a, b)]
    hashes = np.concatenate([s[0] for s in sides])
    text = np.concatenate([s[1] for s in sides])
    counts = np.concatenate([s[2] for s in sides])
    order = text_order(hashes, text)
    hashes, text, counts = hashes[order], text[order], counts[order]
    twin = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    shared = np.bincount(text[twin], np.minimum(counts[twin], counts[twin + 1]), len(a))
    return shared / np.maximum(np.bincount(text, counts, len(a)) - shared, 1)


def verified(pairs: DataFrame, texts: DataFrame, similarity: float, words: int) -> DataFrame:
    """The pairs ``a, b`` whose texts are at least ``similarity`` alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", 1_000_000):
                alike = multiset_similarity(part.column(2), part.column(3), words) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(alike))

    side = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(run, "a binary, b binary")


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Every text's ``node`` and its ``shingles``, each occurrence a different one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                shingle, text = occurrences(*counted_shingles(*string_bytes(part.column(1)), words))
                bounds = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(part)))]).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(bounds), pa.array(shingle))
                yield pa.RecordBatch.from_arrays([part.column(0), sets], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(run, "node binary, shingles array<long>")


def with_company(texts: DataFrame) -> DataFrame:
    """The texts that share ``enough`` of their ``lowest`` shingles with texts of another ``label``.

    No text with a near-duplicate of another label is missing.
    """
    same = Window.partitionBy("shingle")
    items = texts.select(
        F.xxhash64("node").alias("id"), F.xxhash64("label").alias("own"), F.explode("lowest").alias("shingle")
    )
    met = items.select("id", F.min("own").over(same).alias("low"), F.max("own").over(same).alias("high")).where("low < high")
    shared = met.groupBy("id").agg(F.count("*").alias("shared"))
    return texts.join(shared, F.xxhash64("node") == F.col("id")).where("shared >= enough").drop("id", "shared")


def shared_shingles(shingles: np.ndarray, size: np.ndarray, left: int, right: int) -> np.ndarray:
    """How many shingles each of the first ``left`` texts shares with each text from ``right`` on.

    ``shingles`` holds text after text, ``size`` of them each.
    """
    order = np.argsort(shingles)
    text, shingles = np.repeat(np.arange(len(size)), size)[order], shingles[order]
    new = np.diff(shingles, prepend=shingles[:1] - 1) != 0
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1
    text, column = text[often], np.cumsum(new[often]) - 1
    shared = np.zeros((left, len(size) - right))
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(min(4_000_000 // len(size), columns), 1)
    for start in range(0, columns, width):
        some = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(size), width), np.float32)
        held[text[some], column[some] - start] = 1
        shared += held[:left] @ held[right:].T
    return shared


def group_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between the classes of each group, from comparing every two of its texts.

    ``members`` holds ``shingle, node, label`` and ``sets`` the texts' shingles.  A group is cut into
    blocks of bounded size and each task compares two of them.  A text gets one link at most to each
    other class of a block.
    """
    weight = F.greatest(F.size("shingles"), F.lit(BLOCK_SHINGLES // BLOCK_TEXTS))
    sizes = members.join(sets.select("node", weight.alias("weight")), "node").groupBy("shingle").agg(
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
    )
    own = members.join(sizes, "shingle").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = own.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "node", "label", "shingle", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )

    def compare(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("block").combine_chunks()
        label = texts["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        size = pc.list_value_length(texts["shingles"]).to_numpy().astype(np.int64)
        left = int(np.searchsorted(texts["block"].to_numpy(), texts["block"][0].as_py(), side="right"))
        right = left if texts["first"][0].as_py() < texts["second"][0].as_py() else 0
        found = [np.zeros((2, 0), np.int64)]
        if right < len(label) and label.min() < label.max():
            shared = shared_shingles(texts["shingles"].combine_chunks().flatten().to_numpy(), size, left, right)
            for k in range(left):
                alike = shared[k] / np.maximum(size[k] + size[right:] - shared[k], 1) >= similarity
                at = right + np.flatnonzero(alike & (label[right:] != label[k]))
                at = at[np.unique(label[at], return_index=True)[1]]
                found.append(np.stack([np.full(len(at), k), at]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": texts["node"].take(pa.array(a)), "b": texts["node"].take(pa.array(b))})

    return met.join(sets, "node").groupBy("shingle", "first", "second").applyInArrow(compare, "a binary, b binary")


def rare_groups(sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Groups of texts that share one of their rarest shingles: ``shingle, node, label, texts``.

    ``sets`` holds the texts' shingles and ``classes`` each text's ``node`` and ``label``.  Texts of the
    given similarity share at least one of the ``shared - ceil(similarity * size) + 1`` rarest shingles of
    each, where ``shared`` counts those found in several classes; so every two near-duplicates of different
    classes have a group in common.  Groups of the same texts are returned once.
    """
    same, own = Window.partitionBy("shingle"), Window.partitionBy("node")
    shingles = sets.join(classes, "node").select("node", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    often = shingles.select(
        "*", F.count("*").over(same).alias("often"), F.min("label").over(same).alias("low"), F.max("label").over(same).alias("high")
    ).where("low < high")
    ranked = often.select(
        "node", "label", "size", "shingle",
        F.row_number().over(own.orderBy("often", "shingle")).alias("turn"), F.count("*").over(own).alias("shared"),
    )
    needed = F.ceil(F.col("size") * F.lit(similarity) - F.lit(1e-6))
    kept = stored(ranked.where(F.col("turn") <= F.col("shared") - needed + 1).select("shingle", "node", "label"), "near-rare")
    groups = kept.groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("label").alias("low"), F.max("label").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("mark"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("second_mark"),
    ).where("low < high")
    once = groups.groupBy("texts", "mark", "second_mark").agg(F.min("shingle").alias("shingle")).select("shingle", "texts")
    return kept.join(once, "shingle")


def pairs_of(groups: DataFrame) -> DataFrame:
    """Every pair ``a, b`` of texts from different classes in groups of up to ``PAIRED`` texts."""
    order = Window.partitionBy("shingle").orderBy("node")
    ahead = F.array(*[F.lead(F.struct("node", "label"), k).over(order) for k in range(1, PAIRED)])
    met = groups.where(F.col("texts") <= PAIRED).select("node", "label", ahead.alias("others"))
    others = F.filter("others", lambda x: x["label"] != F.col("label"))
    return met.select(F.col("node").alias("a"), F.explode(others).alias("other")).select("a", F.col("other.node").alias("b"))


def labelled(
    docs: DataFrame, similarity: float = 0.8, words: int = 5, registers: int = 126, bands: int = 21
) -> DataFrame:
    """Label every row with its class of near-duplicates: ``doc_id``, ``node``, ``label``.

    ``node`` is the digest of the text and ``label`` the lowest one in the class.

    Equal texts are one node from the start.  In every bucket all texts are compared with its most
    connected one, which finds most classes.  Texts of different classes are then compared wherever they
    share a rare shingle, so no link between two classes is missed, whatever the buckets hold.
    """
    own = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    rows = stored(banded(own, registers, bands, words, similarity), "near-bands")
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.any_value("buckets").alias("buckets"))
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    live = stored(members.join(crowded, "bucket"), "near-members")
    ties = live.groupBy("node").agg(F.sum("size").alias("ties"))
    centers = (
        live.join(ties, "node").groupBy("bucket").agg(F.max(F.struct("ties", "node")).getField("node").alias("b"))
    )
    lowest = rows.groupBy("node").agg(F.any_value("lowest").alias("lowest"), F.any_value("enough").alias("enough"))
    near = stored(with_company(lowest.withColumn("label", F.col("node"))).drop("label"), "near-company")
    wanted = ties.select("node").union(near.select("node")).distinct()
    texts = stored(
        with_matches(
            own.withColumn("node", F.unhex(F.md5("text"))),
            wanted.join(nodes, "node").select("node", F.col("first_id").alias("doc_id")), ["node", "doc_id"],
        ).dropDuplicates(["node"]).select("node", "text"),
        "near-texts",
    )

    def found(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return stored(verified(pairs.distinct(), texts, similarity, words), "near-links")

    links = found(live.select("bucket", F.col("node").alias("a")).join(centers, "bucket"))
    labels = connected(links)
    placed = near.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = stored(with_company(placed).select("node", "label"), "near-classes")
    sets = stored(shingle_sets(texts.join(classes, "node", "left_semi"), words), "near-shingles")
    groups = stored(rare_groups(sets, classes, similarity), "near-groups")
    crowds = group_links(groups.where(F.col("texts") > PAIRED), sets, similarity)
    # Joining links into classes reads them several times, but groups are compared only once.
    labels = connected(links.union(found(pairs_of(groups))).union(stored(crowds, "near-crowds")))

    return rows.select("doc_id", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """Give every document the class of its near-duplicates: ``doc_id``, ``class_id``.

    Two documents are linked if their shingle multisets are at least ``similarity`` alike, and a
    class is whatever links connect; ``class_id`` is its lowest ``doc_id``, or NULL if none of its
    documents has one.  Equal texts always share a class, NULL and empty ones included.
    """
    classes = labelled(docs, similarity, words)
    lowest = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return classes.join(lowest, "label").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every class of near-duplicates: the one with the lowest ``doc_id``.

    Rows that share a ``doc_id`` but not their text are documents of their own, and so are rows
    without one; those stay only where their class has no other.
    """
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first")
    first = labelled(docs).groupBy("label").agg(lowest).select("first.doc_id", "first.node")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5(text_of())).alias("node"), F.struct("*").alias("row")
    )
    kept = with_matches(rows, first, ["node", "doc_id"]).dropDuplicates(["node", "doc_id"])
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_source(spark, source_dir, "documents"))
