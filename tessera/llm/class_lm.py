"""A class-based bigram language model: words share the transitions of their class.

The probability of a word is that of its class after the class before it, times the word's share of its
class.  Exchange clustering sorts the most frequent words into classes: in each round words move to
the class where their neighbours on both sides are most at home.  Every other word that occurs twice or
more then joins the class where it is most at home by the same measure.  Words that occur once stand for
unseen ones and share a class with them.

Word counts cover all training texts.  Only frequent words, at most :data:`KNOWN_WORDS`, are sent to every
task; the classes and counts of rare words are looked up with a join.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import slices, stored, string_bytes, text_of
from tessera.llm.shingles import word_hashes
from tessera.sources.readers import read_source

KNOWN_WORDS = 1 << 19  # words whose counts every task holds, in 12 MB
CLUSTERED, CLASSES = 2048, 64  # words that exchange clustering sorts, and into how many classes
BANDS = 40  # where other words wait for their class, by order of magnitude of the count
RARE, END = CLUSTERED + BANDS, CLUSTERED + BANDS + 1  # the symbols of rare words and of a text's end
SYMBOLS = END + 1
GROUPS = CLASSES + BANDS + 2
UNSEEN = GROUPS - 2  # the class of unseen words and of those that occur once
PIECE_BYTES = 1_000_000
PART_WORDS = 1_000_000  # about how many encoded words a task works on at once
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, with A to Z in lower case, and ``len + 1`` word offsets per text.

    The texts are hashed in pieces that end between two words, so a very long text needs little memory.
    """
    values, offsets = string_bytes(column)
    found, bounds, start = [], np.zeros(len(offsets), np.int64), 0
    while start < len(values):
        end = min(start + PIECE_BYTES, len(values))
        while end < len(values):
            ahead = values[end : end + PIECE_BYTES]
            space = np.flatnonzero((ahead == 32) | ((ahead >= 9) & (ahead <= 13)))
            end += int(space[0]) if len(space) else len(ahead)
            if len(space):
                break
        hashes, within = word_hashes(_LOWER[values[start:end]], np.clip(offsets, start, end) - start)
        found.append(hashes)
        bounds += within
        start = end
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), bounds


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1))) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(counts, at) if len(at) else counts


def word_counts(texts: DataFrame, held: int = 2_000_000) -> DataFrame:
    """``word, n`` over the column ``text``: each distinct word's hash and its occurrences.

    A task adds up its own counts first, for about ``held`` words at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            words, n = _summed(np.concatenate([k for k, _ in kept]), np.concatenate([c for _, c in kept]))
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        kept: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            kept.append(np.unique(words_of(batch.column(0))[0], return_counts=True))
            if sum(len(k) for k, _ in kept) > 2 * held:
                kept = [_summed(np.concatenate([k for k, _ in kept]), np.concatenate([c for _, c in kept]))]
                if len(kept[0][0]) > held:
                    yield packed()
                    kept = []
        if kept:
            yield packed()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by ascending hash, their counts and symbols."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place here, and whether it is here at all."""
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        return at, (self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool))


def encoded(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row, doc_id, held_out`` and the words of every text.

    ``words`` holds each word's place in the vocabulary as a 32-bit number, -1 for a rare word, and
    ``rare`` the hashes of the rare ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                hashes, bounds = words_of(part.column(2))
                at, known = vocabulary.look_up(hashes)
                places = np.where(known, at, -1).astype(np.int32)
                words = pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(places)]
                )
                cuts = np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[~known].view(np.int64)))
                keys = pa.array(np.arange(row, row + len(part)))
                row += len(part)
                yield pa.RecordBatch.from_arrays(
                    [keys, part.column(0), part.column(1), words, rare], ["row", "doc_id", "held_out", "words", "rare"]
                )

    kinds = "row long, doc_id long, held_out boolean, words binary, rare array<long>"
    return texts.select("doc_id", "held_out", "text").mapInArrow(run, kinds)


def word_places(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of all texts' words, and ``len + 1`` word offsets per text."""
    values, offsets = string_bytes(column)
    return values.view(np.int32), offsets // 4


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encoded texts, cut so that a task's working memory does not grow with the length of the texts in a batch."""
    for batch in batches:
        yield from slices(batch, "words", 4 * PART_WORDS)


def frequent_words(counts: DataFrame, most: int = KNOWN_WORDS) -> tuple[Vocabulary, int]:
    """The words that occur at least some power of two times, the lowest that leaves at most ``most``.

    Also returns that power.  The number of words is bounded, whatever the size of the corpus.
    """
    size = F.floor(F.log2("n")).cast("int")
    by_size = {r.size: r.words for r in counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).collect()}
    least, taken = max(by_size, default=-1) + 1, 0
    while least > 0 and taken + by_size.get(least - 1, 0) <= most:
        least -= 1
        taken += by_size.get(least, 0)
    table = counts.where(F.col("n") >= 2**least).select("word", "n").toArrow()
    words, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    symbols = CLUSTERED + np.minimum(np.log2(np.maximum(n, 1)).astype(np.int64), BANDS - 1)
    symbols[np.lexsort((words, -n))[:CLUSTERED]] = np.arange(min(CLUSTERED, len(n)))
    return Vocabulary(words, n, symbols.astype(np.int32)), 2**least


def symbol_pairs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``pair, n``: how often each symbol follows each in encoded texts, as ``before * SYMBOLS + after``."""
    symbols = np.append(vocabulary.symbols, RARE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        for batch in parts(batches):
            places, bounds = word_places(batch.column(0))
            after = np.insert(symbols[places], bounds[1:], END).astype(np.int64)
            before = np.concatenate([[END], after[:-1]])
            pairs, n = np.unique(before * SYMBOLS + after, return_counts=True)
            total[pairs] += n
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["pair", "n"])

    return texts.select("words").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def neighbours(pairs: DataFrame, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each symbol stands before and after each class, as two ``SYMBOLS x GROUPS`` tables."""
    size = SYMBOLS * GROUPS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size))
        for batch in batches:
            before, after = np.divmod(batch.column(0).to_numpy().astype(np.int64), SYMBOLS)
            n = batch.column(1).to_numpy()
            total[0] += np.bincount(before * GROUPS + group[after], n, size)
            total[1] += np.bincount(after * GROUPS + group[before], n, size)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = pairs.select("pair", "n").mapInArrow(count, "total binary").toArrow()["total"].to_pylist()
    total = sum((np.frombuffer(x).reshape(2, SYMBOLS, GROUPS) for x in parts), np.zeros((2, SYMBOLS, GROUPS)))
    return total[0], total[1]


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def transitions(before: np.ndarray, group: np.ndarray) -> np.ndarray:
    """How often each class follows each, from the neighbours after every symbol."""
    table = np.zeros((GROUPS, GROUPS))
    np.add.at(table, group, before)
    return table


def likelihood(table: np.ndarray) -> float:
    """The part of the training texts' log-likelihood that depends on the classes."""
    return float(_x_log_x(table).sum() - _x_log_x(table.sum(0)).sum() - _x_log_x(table.sum(1)).sum())


def move_words(words: np.ndarray, before: np.ndarray, after: np.ndarray, group: np.ndarray, table: np.ndarray) -> None:
    """Move each of ``words`` in turn to the class that gains most likelihood by taking it in.

    ``group`` and ``table`` follow every move.  The words' neighbours count by their classes at the start.
    """
    for w in words:
        table[group[w]] -= before[w]
        table[:, group[w]] -= after[w]
        rest = np.maximum(table, 0)
        gain = np.zeros(CLASSES)
        for side, own in ((rest[:CLASSES], before[w]), (rest[:, :CLASSES].T, after[w])):
            whole = side.sum(1)
            gain += (_x_log_x(side + own) - _x_log_x(side)).sum(1) - _x_log_x(whole + own.sum()) + _x_log_x(whole)
        group[w] = np.argmax(gain)
        table[group[w]] += before[w]
        table[:, group[w]] += after[w]


def exchange(pairs: DataFrame, clustered: int, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sort the first ``clustered`` symbols into classes; returns every symbol's class and the transitions.

    Per round, tasks count each symbol's neighbours by class, and word after word moves where it gains
    most.  The best classes of all rounds are kept.  The tables have a fixed size, whatever the size of
    the corpus.
    """
    group = np.concatenate([np.arange(CLUSTERED) % CLASSES, np.arange(CLASSES, GROUPS)])
    best = None
    for turn in range(rounds + 1):
        before, after = neighbours(pairs, group)
        table = transitions(before, group)
        score = likelihood(table)
        if best is None or score > best[0]:
            best = score, group.copy(), table.copy()
        if turn == rounds:
            break
        move_words(np.arange(clustered), before, after, group, table)
    return best[1], best[2]


def word_contexts(texts: DataFrame, vocabulary: Vocabulary, group: np.ndarray) -> DataFrame:
    """``word, context, n``: how often words without a class of their own stand next to each class.

    A context is the class after the word, or ``GROUPS`` plus the class before it.  A word may have
    several rows for a context.
    """
    symbols = np.append(vocabulary.symbols, RARE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            places, bounds = word_places(batch.column(0))
            hashes = np.append(vocabulary.words, np.uint64(0))[places]
            hashes[places < 0] = batch.column(1).flatten().to_numpy().view(np.uint64)
            own = np.insert(symbols[places], bounds[1:], END)
            at = np.flatnonzero((own >= CLUSTERED) & (own != END))
            classes = group[np.concatenate([[END], own])]
            text = np.repeat(np.arange(len(batch)), np.diff(bounds) + 1)
            words, word = np.unique(hashes[at - text[at]], return_inverse=True)
            met = np.concatenate([classes[at + 2], GROUPS + classes[at]]) if len(at) else at
            pairs, n = np.unique(np.tile(word, 2) * (2 * GROUPS) + met, return_counts=True)
            word, context = np.divmod(pairs, 2 * GROUPS)
            columns = [pa.array(words[word].view(np.int64)), pa.array(context.astype(np.int32)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "context", "n"])

    return texts.select("words", "rare").mapInArrow(count, "word long, context int, n long")


def best_classes(context: np.ndarray, n: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that gains most likelihood by taking in each word, whose contexts start at ``first``."""
    cells = np.concatenate([table[:CLASSES].T, table[:, :CLASSES]])
    gain = np.add.reduceat(_x_log_x(cells[context] + n[:, None]) - _x_log_x(cells)[context], first)
    times = np.add.reduceat(np.where(context < GROUPS, n, 0), first)[:, None]
    for whole in (table[:CLASSES].sum(1), table[:, :CLASSES].sum(0)):
        gain -= _x_log_x(whole + times) - _x_log_x(whole)
    return gain.argmax(1)


def placed_words(contexts: DataFrame, table: np.ndarray) -> DataFrame:
    """``word, n, place``: the occurrences and the class of every word with contexts."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(2)).to_numpy())])
            met = batch.column(2).flatten()
            context, n = met.field("context").to_numpy(), met.field("n").to_numpy()
            found, start = [], 0
            while start < len(batch):
                end = max(int(np.searchsorted(bounds, bounds[start] + 10_000, side="right")) - 1, start + 1)
                some = slice(bounds[start], bounds[end])
                found.append(best_classes(context[some], n[some], bounds[start:end] - bounds[start], table))
                start = end
            own = np.concatenate([np.zeros(0, np.int64), *found])
            own[batch.column(1).to_numpy() == 1] = UNSEEN
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own.astype(np.int32))], ["word", "n", "place"])

    summed = contexts.repartition("word").groupBy("word", "context").agg(F.sum("n").alias("n"))
    words = summed.groupBy("word").agg(
        F.sum(F.when(F.col("context") < GROUPS, F.col("n")).otherwise(0)).alias("n"), F.collect_list(F.struct("context", "n")).alias("met")
    )
    return words.mapInArrow(place, "word long, n long, place int")


def with_rare_words(texts: DataFrame, rare: DataFrame) -> DataFrame:
    """Encoded texts with ``met``: which of their rare words are known, with class and count."""
    words = texts.select("row", F.posexplode("rare").alias("at", "word")).join(rare, "word")
    met = words.groupBy("row").agg(F.collect_list(F.struct("at", "place", "n")).alias("met"))
    return texts.drop("rare").join(met, "row", "left")


@dataclass(frozen=True)
class Classes:
    """The class and count of every frequent word, and of unseen words at the end."""

    group: np.ndarray
    counts: np.ndarray

    def read(self, words: pa.Array, met: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The class and count of every word, and ``len + 1`` word offsets per text."""
        places, bounds = word_places(words)
        group, counts = self.group[places], self.counts[places]
        rare = np.flatnonzero(places < 0)
        text = np.repeat(np.arange(len(met)), pc.list_value_length(met).fill_null(0).to_numpy())
        found = met.flatten()
        at = rare[np.searchsorted(rare, bounds[:-1])[text] + found.field("at").to_numpy()]
        group[at], counts[at] = found.field("place").to_numpy(), found.field("n").to_numpy()
        return group, counts, bounds


def class_pairs(texts: DataFrame, classes: Classes) -> np.ndarray:
    """How often each class follows each in texts that know their rare words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GROUPS * GROUPS, np.int64)
        for batch in parts(batches):
            group, _, bounds = classes.read(batch.column(0), batch.column(1))
            after = np.insert(group, bounds[1:], GROUPS - 1)
            total += np.bincount(np.concatenate([[GROUPS - 1], after[:-1]]) * GROUPS + after, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    found = texts.select("words", "met").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(GROUPS * GROUPS)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(GROUPS, GROUPS)


@dataclass(frozen=True)
class ClassModel:
    """Log10 probabilities of a class after a class, and what a word's share of its class follows from.

    The share is the word's count divided by the class's ``sizes``.  Among unseen words and those that occur
    once, and for a token's base probability, it is the count plus one, divided by a total.
    """

    classes: Classes
    follows: np.ndarray
    sizes: np.ndarray
    texts: int
    tokens: int
    base_total: int

    def score(self, words: pa.Array, met: pa.Array) -> dict[str, pa.Array]:
        """Per text: its tokens, the known ones and both scores."""
        group, n, bounds = self.classes.read(words, met)
        texts, size = len(words), np.diff(bounds)
        after = np.insert(group, bounds[1:], GROUPS - 1)
        steps = self.follows[np.concatenate([[GROUPS - 1], after])[:-1], after]
        text = np.repeat(np.arange(texts), size)
        once = group == UNSEEN
        share = np.log10((n + once) / np.where(once, 2 * self.sizes[UNSEEN] + 1, self.sizes[group]))
        score = np.bincount(np.repeat(np.arange(texts), size + 1), steps, texts) + np.bincount(text, share, texts)
        base = np.bincount(text, np.log10(n + 1), texts) + np.log10(self.texts + 1) - (size + 1) * np.log10(self.base_total)
        known = np.bincount(text[n > 0], minlength=texts) + (self.texts > 0)
        return {"n_tokens": pa.array(size + 1), "n_known": pa.array(known), "base_score": pa.array(base), "score": pa.array(score)}


def fit(texts: DataFrame, counts: DataFrame, smoothing: float = 20.0) -> tuple[ClassModel, DataFrame]:
    """Fit the model to the texts that are not ``held_out``, given their word counts.

    A class that rarely follows another gets a probability near its overall share, which weighs as
    much as ``smoothing`` occurrences.  Also returns all texts in the form that the model scores.
    """
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary, least = frequent_words(counts)
    rows = stored(encoded(texts, vocabulary), "language-texts")
    learned = rows.where(~F.col("held_out"))
    pairs = stored(symbol_pairs(learned, vocabulary).coalesce(8), "language-pairs")
    group, table = exchange(pairs, min(CLUSTERED, len(vocabulary.words)))
    placed = stored(placed_words(word_contexts(learned, vocabulary, group), table), "language-classes")
    own = group[vocabulary.symbols]
    frequent = placed.where(F.col("n") >= least).select("word", "place").toArrow()
    own[vocabulary.look_up(frequent["word"].to_numpy().view(np.uint64))[0]] = frequent["place"].to_numpy()
    classes = Classes(np.append(own, UNSEEN), np.append(vocabulary.counts, 0))
    rows = stored(with_rare_words(rows, placed.where(F.col("n") < least)), "language-known")
    table = class_pairs(rows.where(~F.col("held_out")), classes)
    overall = (table.sum(0) + 1) / (table.sum() + GROUPS)
    follows = (table + smoothing * overall) / (table.sum(1, keepdims=True) + smoothing)
    ends = int(table[:, -1].sum())
    return ClassModel(classes, np.log10(follows), table.sum(0), ends, n + ends, n + ends + distinct + (ends > 0) + 1), rows


def train(texts: DataFrame, counts: DataFrame, smoothing: float = 20.0) -> ClassModel:
    """Fit the model to the column ``text``, given its word counts."""
    own = texts.select(F.lit(None).cast("long").alias("doc_id"), F.lit(False).alias("held_out"), text_of().alias("text"))
    return fit(own, counts, smoothing)[0]


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all texts with a model learned from those that are not held out.

    ``held_out`` is a condition on ``doc_id``; NULL counts as false.  Returns ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score``: tokens are words and one end per text, known
    ones occur in training, ``base_score`` is the text's log10 probability by add-one word counts and
    ``score`` that by this model.  NULL and empty texts are an end only; without any training text all
    tokens are unknown.  Every row is scored, repeated ones alike.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_of().alias("text")
    )
    model, rows = fit(texts, stored(word_counts(texts.where(~F.col("held_out"))), "language-words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            made = model.score(batch.column(2), batch.column(3))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made.values()], ["doc_id", "held_out", *made])

    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = rows.select("doc_id", "held_out", "words", "met").mapInArrow(run, kinds)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of the ids is held out from learning."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 2
    return score_texts(read_source(spark, source_dir, "documents"), held_out)
