"""Remove long byte strings that occur more than once anywhere in the corpus.

A string of ``length`` bytes is judged by its hash, but only where it can repeat.  Every such string
has an anchor: of the 64-byte windows inside it, the one with the lowest hash.  Equal strings have
equal anchors, so a string whose anchor occurs once in the corpus occurs once itself, and anchors
are rare enough (one in some 170 bytes) to be counted over all texts.  Around the repeated ones all
strings are hashed.  Every part of the texts sends each of its hashes once or twice to the range that
the hash lies in, and gets those back that occur again; they mark what to remove.  However common a
passage is, a range therefore receives it at most twice from each part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import groups_for, slices, stored, string_bytes, text_of, with_matches
from tessera.llm.shingles import rolling_hashes
from tessera.sources.readers import read_source

ANCHOR = 64
PLACE_BITS = 28  # room for a position in the bytes that are handled at once
PART_BYTES, RANGE_STRINGS = 2_000_000, 1_000_000  # about how much one part of the texts and one range of hashes hold


def anchored_runs(
    values: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with a common anchor: anchor hash, text, first start, number of starts.

    Starts are positions in ``values``.  Strings never reach into the next text.
    """
    none = np.zeros(0, np.int64)
    if len(values) < length:
        return none, none, none, none
    windows = rolling_hashes(values, ANCHOR)
    low = np.uint64((1 << PLACE_BITS) - 1)
    best = (windows & ~low) | np.arange(len(windows), dtype=np.uint64)
    span, step = length - ANCHOR + 1, 1
    while 2 * step <= span:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    if span > step:
        best = np.minimum(best[: len(best) - (span - step)], best[span - step :])
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[:-1][text]
    anchor = (best[start] & low).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return windows[anchor[at]].view(np.int64), text[at], start[at], np.diff(np.append(at, len(start)))


def _lists(values: np.ndarray, text: np.ndarray, rows: int) -> pa.ListArray:
    """Values grouped by ascending text number, one list per text."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(rows + 1)).astype(np.int32)), pa.array(values))


def anchored_strings(values: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every string whose anchor is one of ``anchors``."""
    anchor, _, start, count = anchored_runs(values, offsets, length)
    wanted = np.isin(anchor, anchors)
    edges = np.zeros(len(values) + 1, np.int64)
    edges[start[wanted]] += 1
    edges[start[wanted] + count[wanted]] -= 1
    at = np.flatnonzero(np.cumsum(edges))
    return at, rolling_hashes(values, length)[at]


def without_strings(values: np.ndarray, offsets: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[int, int, int, str]]:
    """For each text that loses bytes to the strings at ``starts``: its number, the bytes removed,
    the maximal removed runs, and the SHA-256 of what is left."""
    edges = np.zeros(len(values) + 1, np.int64)
    edges[starts] += 1
    edges[starts + length] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    for k in np.unique(np.searchsorted(offsets, starts, side="right") - 1):
        own = slice(offsets[k], offsets[k + 1])
        lost = gone[own]
        runs = int(lost[0]) + np.count_nonzero(lost[1:] & ~lost[:-1])
        yield int(k), np.count_nonzero(lost), runs, hashlib.sha256(values[own][~lost].tobytes()).hexdigest()


def part_strings(
    part: pa.Table, length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """A few texts at a time: their rows, bytes and offsets, and their anchored strings' starts and hashes."""
    for batch in part.select(["node", "text", "anchors"]).combine_chunks().to_batches():
        for few in slices(batch, "text", 1_000_000):
            values, offsets = string_bytes(few.column(1))
            anchors = few.column(2).flatten().to_numpy(zero_copy_only=False)
            yield few, values, offsets, *anchored_strings(values, offsets, anchors, length)


def strings_by_range(texts: DataFrame, length: int, ranges: int) -> DataFrame:
    """``range, part, strings``: the hashes of each ``part`` of the texts, dealt into ranges.

    A hash comes once, or twice if the part has it more than once.
    """

    def dealt(part: pa.Table) -> pa.Table:
        found, times = np.unique(np.concatenate([hashes for *_, hashes in part_strings(part, length)]), return_counts=True)
        found = np.repeat(found, np.minimum(times, 2))
        home = (found % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        found, home = found[order], home[order]
        at = np.flatnonzero(np.diff(home, prepend=-1))
        rows = [x.tobytes() for x in np.split(found, at[1:])] if len(at) else []
        return pa.table({"range": home[at], "part": np.full(len(at), part["part"][0].as_py()), "strings": pa.array(rows, pa.binary())})

    return texts.groupBy("part").applyInArrow(dealt, "range long, part long, strings binary")


def cut_texts(texts: DataFrame, length: int) -> DataFrame:
    """``node, n_removed, n_spans, left`` of every text that loses something.

    ``texts`` has each text once, as ``node, text`` and its repeated ``anchors``.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(groups_for(size, PART_BYTES))))

    def repeated(group: pa.Table) -> pa.Table:
        rows = [np.frombuffer(x, np.uint64) for x in group["strings"].to_pylist()]
        every = np.concatenate(rows)
        ordered = np.sort(every)
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        # One search for the whole range, so that its cost does not grow with the number of parts.
        repeats = again[np.minimum(np.searchsorted(again, every), len(again) - 1)] == every if len(again) else np.zeros(len(every), bool)
        parts = np.split(repeats, np.cumsum([len(x) for x in rows])[:-1])
        found = [np.unique(x[own]).tobytes() for x, own in zip(rows, parts)]
        answer = pa.table({"part": group["part"], "strings": pa.array(found, pa.binary())})
        return answer.filter(pa.array([len(x) > 0 for x in found], pa.bool_()))

    def cut(part: pa.Table, answers: pa.Table) -> pa.Table:
        made = []
        if part.num_rows and answers.num_rows:
            again = np.frombuffer(b"".join(answers["strings"].to_pylist()), np.uint64)
            for few, values, offsets, at, hashes in part_strings(part, length):
                for k, *figures in without_strings(values, offsets, at[np.isin(hashes, again)], length):
                    made.append((few.column(0)[k].as_py(), *figures))
        columns = zip(*made) if made else [()] * 4
        kinds = {"node": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64(), "left": pa.string()}
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns)})

    sent = strings_by_range(texts, length, groups_for(size, RANGE_STRINGS))
    answers = sent.groupBy("range").applyInArrow(repeated, "part long, strings binary")
    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        cut, "node binary, n_removed long, n_spans long, left string"
    )


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a ``length``-byte string found elsewhere covers.

    Texts are UTF-8 bytes and strings lie within one text; the other occurrence may be in the same
    text and may overlap.  All strings are judged on the input.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the bytes left.  NULL
    and short texts stay whole.  Equal texts of at least ``length`` bytes lose everything.
    """

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                anchor, text, _, _ = anchored_runs(*string_bytes(part.column(4)), length)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], _lists(anchor, text, part.num_rows)], ["doc_id", "node", "n_bytes", "whole", "anchors"]
                )

    own = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    node = F.unhex(F.md5("text"))
    rows = stored(
        own.select("doc_id", node.alias("node"), F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"), "text")
        .mapInArrow(anchors_of, "doc_id long, node binary, n_bytes long, whole string, anchors array<long>"),
        "repeat-anchors",
    )
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("anchors").alias("anchors"))
    each = nodes.select("node", "doc_id", F.explode("anchors").alias("anchor"))
    # Stored, so that the join can split a common anchor's rows over several tasks.
    again = stored(each.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("anchor"), "repeat-again")
    near = stored(each.join(again, "anchor").groupBy("node", "doc_id").agg(F.collect_set("anchor").alias("anchors")), "repeat-nodes")
    texts = stored(
        with_matches(own.withColumn("node", node), near, ["node", "doc_id"]).dropDuplicates(["node"]).select("node", "text", "anchors"),
        "repeat-texts",
    )
    done = cut_texts(texts, length)
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return (
        rows.drop("anchors").join(nodes.select("node", "copies"), "node").join(done, "node", "left")
        .select(
            "doc_id", "n_bytes",
            F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("left", "whole")).alias("kept_sha256"),
        )
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document loses to 400-byte strings that occur elsewhere."""
    return remove_repeats(read_source(spark, source_dir, "documents"))
