"""Document fingerprints from a text's least probable byte windows.

Every 64-byte window is ranked by how rare its entropy is in the corpus, which is counted first: the
fewer windows have it, the less probable the window.  A window is a feature if it ranks first in
enough of the neighbourhoods it lies in.  Features are hashed into a
chain of Bloom filters, a new filter following each full one, and two chains are alike as far as
their filters share more bits than chance would have it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera.llm.common import slices, string_bytes
from tessera.llm.shingles import mix

WINDOW = 64  # bytes in a feature
NEIGHBOURS = 64  # windows in a neighbourhood
WINS = 16  # neighbourhoods that a feature must lead
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
OUTSIDE = 255  # a byte that UTF-8 never uses
LEVEL_BITS = 15  # what a window lacks to full entropy is counted in steps of half a unit
LEVELS = (WINDOW * 6 << 16 >> LEVEL_BITS) + 1
PLAIN = LEVELS // 2  # from here on a window has at most half the entropy it could have


def spread_out(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a window of outside bytes before, between and after them, and their starts."""
    rows = len(offsets) - 1
    starts = offsets[:-1] + WINDOW * np.arange(1, rows + 1)
    padded = np.full(len(values) + WINDOW * (rows + 1), OUTSIDE, np.uint8)
    padded[np.arange(len(values)) + np.repeat(starts - offsets[:-1], np.diff(offsets))] = values
    return padded, starts


def window_repeats(padded: np.ndarray) -> np.ndarray:
    """For the window that starts at each byte, the sum of c log2 c over its byte counts c.

    This is what a window lacks to full entropy, in fixed point.  It slides: a byte that enters or
    leaves changes the sum by how often its value stands in the rest of the window.
    """
    size = len(padded)
    before, after = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    for d in range(1, WINDOW):
        same = (padded[d:] == padded[:-d]).view(np.uint8)
        before[d:] += same
        after[:-d] += same
    counts = np.arange(WINDOW + 1, dtype=float)
    total = counts * np.log2(np.maximum(counts, 1))
    gain = np.round(np.diff(total) * 65536).astype(np.int64)
    entered, left = np.cumsum(gain[before]), np.cumsum(gain[after])
    ends = entered[WINDOW - 1 :].copy()
    ends[1:] -= left[: size - WINDOW]
    return ends


def entropy_ranks(df: DataFrame, text: str = "text") -> list[int]:
    """The rank of each level of entropy among all windows of a text column, the rarest first.

    Plain windows, such as rules and runs of blanks, are rare too but alike in unrelated texts, so they
    rank after all others.  Whole texts are read.  Without any window, higher entropy ranks first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for part in slices(batch, text, 1_000_000):
                values, offsets = string_bytes(part.column(0))
                padded, starts = spread_out(values, offsets)
                windows = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
                edges = np.zeros(len(padded) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + windows, -1)
                lack = window_repeats(padded)
                found += np.bincount(lack[np.cumsum(edges)[: len(lack)] > 0] >> LEVEL_BITS, minlength=LEVELS)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["level", "windows"])

    levels = df.select(text).mapInArrow(count, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("windows"))
    windows = np.zeros(LEVELS, np.int64)
    for level, n in levels.collect():  # at most LEVELS rows
        windows[level] = n
    order = np.lexsort((windows, np.arange(LEVELS) >= PLAIN))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks.tolist()


def features(values: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the selected windows and the text each comes from, in text order.

    Within a level of entropy, windows with more of it come first, then earlier ones.  A text shorter
    than a window is one feature; an empty one has none.
    """
    padded, starts = spread_out(values, offsets)
    sizes = np.diff(offsets)
    windows = np.maximum(sizes - WINDOW + 1, np.minimum(sizes, 1))
    text = np.repeat(np.arange(len(sizes)), windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + starts[text]
    lack = window_repeats(padded)
    key = np.full(len(lack), np.iinfo(np.int64).max)
    key[at] = (ranks[lack[at] >> LEVEL_BITS] << LEVEL_BITS | lack[at] & (1 << LEVEL_BITS) - 1) << 32 | at
    best, step = key, 1
    while step < NEIGHBOURS:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    best = best[best < np.iinfo(np.int64).max] & 0xFFFFFFFF
    wins = np.bincount(best, minlength=len(lack))
    picked = wins[at] >= WINS
    # A short text's only window reaches into the bytes outside, alike for equal texts.
    picked |= (sizes < WINDOW)[text]
    at, text = at[picked], text[picked]
    words = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[at].view(np.uint64)
    hashes = np.zeros(len(at), np.uint64)
    for column in words.T:
        hashes = mix(hashes * np.uint64(31) + column + np.uint64(1))
    order = np.lexsort((at, hashes, text))
    again = np.zeros(len(at), bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return hashes[~again], text[~again]


def digests(values: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> list[str]:
    """The chained Bloom filters of every text, as base64."""
    hashes, text = features(values, offsets, ranks)
    rows = len(offsets) - 1
    counts = np.bincount(text, minlength=rows)
    filters = -(-counts // FILTER_FEATURES)
    first = np.concatenate([[0], np.cumsum(filters)])
    rank = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    into = first[text] + rank // FILTER_FEATURES
    bits = np.zeros((first[-1], FILTER_BITS), bool)
    for k in range(HASHES):
        bits[into, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:b].tobytes()).decode() for a, b in zip(first[:-1], first[1:])]


def with_fingerprint(df: DataFrame, ranks: list[int], text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column to every row, under ``name``.

    ``ranks`` comes from :func:`entropy_ranks`; keep it with the fingerprints, since only those made with
    the same ranks can be compared.  With it, equal texts have equal fingerprints in any table and session.  A NULL or empty text has an
    empty one.  Whole texts are read.
    """
    at, ranked = df.columns.index(text), np.array(ranks, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 1_000_000):
                made = pa.array(digests(*string_bytes(part.column(at)), ranked), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, name])

    return df.mapInArrow(run, StructType(df.schema.fields + StructType().add(name, StringType()).fields))


def similarity(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1.

    Each filter of the shorter chain is compared with all of the longer one and keeps its best
    match: the shared bits above chance, as a part of all that could be shared.
    """
    if a == b:
        return 1.0
    sides = [np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (a, b)]
    short, long = sorted(sides, key=len)
    if not len(short):
        return 0.0
    ones = [np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (short, long)]
    shared = np.bitwise_count(short[:, None, :] & long[None, :, :]).sum(axis=2, dtype=np.int64)
    chance = ones[0][:, None] * ones[1][None, :] / FILTER_BITS
    most = np.minimum(ones[0][:, None], ones[1][None, :])
    return float(np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1).max(axis=1).mean())


def likeness(a: str, b: str) -> Column:
    """:func:`similarity` of two fingerprint columns."""

    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([similarity(i, j) for i, j in zip(x, y)], dtype=float)

    return F.pandas_udf(compare, "double")(a, b)
