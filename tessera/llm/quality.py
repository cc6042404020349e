"""A quality score from regularised quadratic discriminant analysis of document statistics.

Each document becomes a short vector of transformed statistics of its bytes.  Per class, the mean
and a covariance shrunk towards its diagonal are fitted on labelled documents; the score compares
the two Gaussian log densities, whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import slices, stored, string_bytes, text_of
from tessera.sources.readers import read_source

# Byte classes whose share of a text is a statistic: capitals, digits, symbols, sentence marks.
BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~_=+{}[]\\/", b"!?", b".,;:'\"()-")
# Short texts say little: every share is taken as if this many bytes of plain prose came first,
# with these shares of the five classes and of non-ASCII bytes.
PRIOR_BYTES = 300
PRIOR_SHARES = (0.02, 0.002, 0.002, 0.001, 0.03, 0.03)
FEATURES = 12


def statistics(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` transformed statistics per text.

    They are the logarithms of length, word length and line length, log-odds of the byte classes
    and of non-ASCII bytes, how far the text compresses, and how often a word starts like the one
    before it.  Empty texts get the values of a text without content, never NaN.
    """
    rows = len(offsets) - 1
    sizes = np.diff(offsets).astype(np.float64)

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[offsets[1:]] - total[offsets[:-1]]).astype(np.float64)

    space = np.isin(values, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
    starts = ~space
    starts[1:] &= space[:-1]
    heads = offsets[:-1][sizes > 0]
    starts[heads] = ~space[heads]
    where = np.flatnonzero(starts)
    words = share(starts)
    # A word resembles its predecessor if the first four bytes agree.
    padded = np.concatenate([values, np.zeros(4, np.uint8)]).astype(np.uint32)
    head = padded[where] | padded[where + 1] << 8 | padded[where + 2] << 16 | padded[where + 3] << 24
    same = np.zeros(len(values), bool)
    same[where[1:]] = head[1:] == head[:-1]
    counts = [share(np.isin(values, np.frombuffer(c, np.uint8))) for c in BYTE_CLASSES]
    counts.append(share(values > 127))
    odds = [
        np.log((c + p * PRIOR_BYTES) / (sizes - c + (1 - p) * PRIOR_BYTES)) for c, p in zip(counts, PRIOR_SHARES)
    ]
    plain = PRIOR_BYTES / 6  # words in the prose put first
    view = memoryview(values)
    packed = np.array([len(zlib.compress(view[a:b], 1)) for a, b in zip(offsets[:-1], offsets[1:])], np.float64)
    out = np.stack([
        np.log(sizes + PRIOR_BYTES),
        np.log((sizes + PRIOR_BYTES) / (words + plain)),
        np.log((sizes + PRIOR_BYTES) / (share(values == 10) + 1)),
        *odds,
        np.log((packed + 0.5 * PRIOR_BYTES) / (sizes + PRIOR_BYTES)),
        np.log((share(same) + 0.5) / (words + plain)),
        np.log((share(np.isin(values, np.frombuffer(b"|!*", np.uint8))) + 0.5) / (words + plain)),
    ], axis=1)
    return out.reshape(rows, FEATURES)


def document_statistics(docs: DataFrame, slice_bytes: int = 4_000_000) -> DataFrame:
    """``doc_id`` and ``features`` for every row; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", slice_bytes):
                rows = statistics(*string_bytes(part.column(1)))
                features = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, rows.size + 1, FEATURES, dtype=np.int32)), pa.array(rows.ravel())
                )
                yield pa.RecordBatch.from_arrays([part.column(0), features], ["doc_id", "features"])

    source = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    return source.mapInArrow(run, "doc_id long, features array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Fitted class densities: per class the mean, the Cholesky factor's inverse and a constant."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1, between 0 and 1."""
        logs = [
            c - 0.5 * np.square((rows - m) @ w.T).sum(axis=1)
            for m, w, c in zip(self.means, self.whiten, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-3) -> Discriminant:
    """Fit the two classes from ``features`` and ``label`` (0 or 1) over all labelled rows.

    Tasks return sums, squares and counts only.  ``shrinkage`` is the weight of the diagonal in
    each covariance, ``ridge`` a variance added to every statistic.  A class without rows takes the
    moments of the other one, so that the score is 0.5 everywhere when nothing is known.
    """
    width = FEATURES + FEATURES * FEATURES + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = rows[labels == k]
                total[k] += np.concatenate([own.sum(axis=0), (own.T @ own).ravel(), [len(own)]])
        yield pa.RecordBatch.from_arrays(
            [pa.array([0, 1], pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["label", "sums"]
        )

    parts = labelled.select("features", F.col("label").cast("int")).mapInArrow(moments, "label int, sums array<double>")
    sums = parts.select("label", F.posexplode("sums").alias("i", "x")).groupBy("label", "i").agg(F.sum("x").alias("x"))
    total = np.zeros((2, width))
    for r in sums.collect():
        total[r["label"], r["i"]] = r["x"]
    counts = total[:, -1]
    for k in (0, 1):
        if counts[k] == 0:
            total[k] = total[1 - k]
    means, whiten, constants = [], [], []
    for k in (0, 1):
        n = max(total[k, -1], 1)
        mean = total[k, :FEATURES] / n
        spread = total[k, FEATURES:-1].reshape(FEATURES, FEATURES) / n - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(spread), 0))
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * diagonal + ridge * np.eye(FEATURES))
        prior = np.log((counts[k] + 1) / (counts.sum() + 2))
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        constants.append(prior - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(constants))


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7
) -> DataFrame:
    """Score every document with a discriminant learned from the labels that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, others ignored); ``held_out`` is a
    condition on ``doc_id``.  Returns ``doc_id, held_out, score, predicted``.  Only the text is
    scored; empty texts get a score like any other.
    """
    rows = stored(document_statistics(docs).withColumn("held_out", held_out), "quality-statistics")
    known = labels.where(F.col("quality").isin(0, 1)).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label")
    )
    model = fit(rows.where(~F.col("held_out")).join(known, "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(model.score(features))], ["doc_id", "held_out", "score"]
            )

    scored = rows.select("doc_id", "held_out", "features").mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    return score_quality(
        read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"), held_out
    )
