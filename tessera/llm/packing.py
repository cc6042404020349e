"""Pack token sequences by non-negative least squares over length combinations.

Long documents fill whole sequences by themselves; what remains of every document is a piece
shorter than a sequence.  Piece lengths are counted in steps of a few tokens, all combinations of up
to three lengths that fill a sequence are listed, and non-negative least squares finds how often to
use each so that together they match the histogram.  The counts are rounded down, and the pieces
left over are packed greedily.
"""

from __future__ import annotations

import base64
import bisect
import functools
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import groups_for, slices, stored, text_of
from tessera.sources.readers import read_source

# How the vocabulary's text is split before merging, and the id that ends a document.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 1
# The fast encoder's pattern search runs out of stack somewhere beyond 100,000 white-space characters.
LONG_SPACE = 10_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@functools.cache
def text_encoder(path: str) -> Callable[[str], list[int]]:
    """The ids of a text by a rank file (a base64 token and its id on each line) and its tokenizer file.

    The tokenizer file has the same name but ends in ``.json``, and its ids are the ones that count.
    The rank file's encoder is several times as fast and gives the same ids, except for texts that
    hold one of the tokenizer's added tokens or a very long run of white space.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    added = [token.content for token in whole.get_added_tokens_decoder().values()]
    long_space = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or len(text) >= LONG_SPACE and long_space.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def token_pieces(docs: DataFrame, window: int = 2048, ranks: str | None = None) -> DataFrame:
    """Tokenize whole texts and cut each document into pieces of at most ``window`` ids.

    Every document ends with :data:`END_ID`, so a NULL or empty text is one id.  ``ranks`` is the
    rank file, by default ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names where
    the task runs; the tokenizer file lies beside it.  ``ids_crc32`` covers the piece's ids as
    little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            for part in slices(batch, "text", 2_000_000):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encode(text), END_ID], "<u4")
                    for start in range(0, len(ids), window):
                        cut = ids[start : start + window]
                        rows.append((doc_id, start, len(cut), zlib.crc32(cut), len(ids)))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, PIECES)


def combinations(units: int) -> np.ndarray:
    """All ways to fill ``units`` with one, two or three lengths: a row of lengths each, 0 unused."""
    three = [(a, b, units - a - b) for a in range(1, units) for b in range(1, a + 1) if 0 < units - a - b <= b]
    two = [(a, units - a, 0) for a in range((units + 1) // 2, units)]
    return np.array([(units, 0, 0), *two, *three])


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by the active-set method.

    The most helpful column enters the solution, and columns that would turn negative leave it.
    """
    x = np.zeros(a.shape[1])
    inside = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(inside, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-8 * max(1.0, np.abs(b).max()):
            break
        inside[gain.argmax()] = True
        while True:
            free = np.flatnonzero(inside)
            solved = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if solved.min() > 0:
                break
            low = solved <= 0
            step = np.min(x[free][low] / np.maximum(x[free][low] - solved[low], 1e-300))
            x[free] += step * (solved - x[free])
            inside[free[x[free] <= 1e-12]] = False
            x[~inside] = 0
        x[free] = solved
    return x


def assign_sequences(lengths: np.ndarray, window: int, step: int) -> np.ndarray:
    """The sequence number of every piece; no sequence holds more than ``window`` tokens."""
    found = np.full(len(lengths), -1, np.int64)
    units = window // step
    sizes = -(-lengths // step)
    order = np.argsort(sizes, kind="stable")
    bounds = np.searchsorted(sizes[order], np.arange(units + 2))
    pools = [order[bounds[k] : bounds[k + 1]] for k in range(units + 1)]
    used = np.zeros(units + 1, np.int64)
    left = np.array([len(p) for p in pools])
    ways = combinations(units)
    uses = np.zeros((units + 1, len(ways)))
    for column in ways.T:
        np.add.at(uses, (column, np.arange(len(ways))), 1)
    uses[0] = 0
    counts = nonnegative_least_squares(uses, left.astype(float))
    number = 0
    for k in np.argsort(-counts, kind="stable"):
        times = int(counts[k] + 1e-6)
        need = np.unique(ways[k][ways[k] > 0], return_counts=True)
        times = min([times, *(left[need[0]] // need[1])])
        if counts[k] < 1:
            break
        for size in ways[k][ways[k] > 0]:
            found[pools[size][used[size] : used[size] + times]] = np.arange(number, number + times)
            used[size] += times
            left[size] -= times
        number += times
    # Greedy rest: longest piece first, into the fullest open sequence that still has room.
    room: list[tuple[int, int]] = []
    rest = np.flatnonzero(found < 0)
    for i in rest[np.argsort(-lengths[rest], kind="stable")]:
        at = bisect.bisect_left(room, (int(lengths[i]), -1))
        if at < len(room):
            free, into = room.pop(at)
        else:
            free, into, number = window, number, number + 1
        found[i] = into
        if free > lengths[i]:
            bisect.insort(room, (free - int(lengths[i]), into))
    return found


def pack_pieces(
    pieces: DataFrame, window: int = 2048, step: int = 16, pieces_per_group: int = 100_000
) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Pieces are dealt into hash groups of bounded size and every group is packed in a task of its
    own, so at most one poorly filled sequence comes from each group.  Offsets start at 0 and leave
    no gaps.  ``window`` must be a multiple of ``step``; a piece longer than ``window`` is an error.
    """
    groups = groups_for(pieces.count(), pieces_per_group)

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        lengths = group["length"].to_numpy()
        if lengths.max() > window:
            raise ValueError(f"a piece of {lengths.max()} tokens does not fit a sequence of {window}")
        sequence = assign_sequences(lengths, window, step)
        order = np.argsort(sequence, kind="stable")
        begin = np.cumsum(lengths[order]) - lengths[order]
        offset = np.empty_like(begin)
        offset[order] = begin - begin[np.searchsorted(sequence[order], sequence[order])]
        sequence += group["group"][0].as_py() << 32
        return group.drop(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, window: int = 2048, ranks: str | None = None) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``window`` tokens.

    Returns a row per piece.  Rows that repeat a document are packed each for itself; an empty
    table gives no pieces.
    """
    return pack_pieces(stored(token_pieces(docs, window, ranks), "token-pieces"), window)


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_source(spark, source_dir, "documents"))
