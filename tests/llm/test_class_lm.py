"""Language-model scores: exact counts, probabilities that add up, and better guesses than word counts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import class_lm

def held_out():
    return F.col("doc_id") % 3 == 2


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def expected(rows):
    known = Counter(t for i, text in rows if i is None or i % 3 != 2 for t in tokens(text))
    n, v = sum(known.values()), len(known)
    out = []
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((known[t] + 1) / (n + v + 1)) for t in own)
        out.append((i, i is not None and i % 3 == 2, len(own), sum(known[t] > 0 for t in own), n, round(base, 6)))
    return sorted(out, key=repr)


def scored(docs):
    return sorted(((*r[:5], round(r.base_score, 6)) for r in class_lm.score_texts(docs, held_out()).collect()), key=repr)


def sentences(seed, count):
    """Made-up sentences: an article, an adjective, a noun and a verb, each drawn from its own words."""
    draw = random.Random(seed)
    kinds = [["The", "a"], [f"adj{i}" for i in range(40)], [f"noun{i}" for i in range(40)], [f"verb{i}" for i in range(40)]]
    return [(i, " ".join(draw.choice(k) for _ in range(6) for k in kinds)) for i in range(count)]


@pytest.mark.parametrize("most", [class_lm.KNOWN_WORDS, 3])
def test_counts_match_plain_reading(spark, make_docs, monkeypatch, most):
    # With few frequent words, the others take the way of rare ones.
    monkeypatch.setattr(class_lm.frequent_words, "__defaults__", (most,))
    monkeypatch.setattr(class_lm, "PIECE_BYTES", 50)
    rows = sentences(1, 30) + [(100, None), (101, ""), (102, " \n "), (103, "THE the Ünder\tÜNDER"), (104, "x" * 500 + " new new"), (None, "the end"), (7, "the end"), (7, "the end")]
    assert scored(make_docs(rows)) == expected(rows)


@pytest.mark.parametrize("rows", [[], [(2, "all held out"), (5, None)], [(1, None)]])
def test_little_to_learn_from(spark, make_docs, rows):
    assert scored(make_docs(rows)) == expected(rows)
    assert all(math.isfinite(r.score) for r in class_lm.score_texts(make_docs(rows), held_out()).collect())


def test_classes_are_found_and_guess_better(spark, make_docs):
    docs = make_docs(sentences(2, 3000))
    learned = docs.where(~held_out())
    model = class_lm.train(learned, class_lm.word_counts(learned))
    # All that may follow a class, and all words of a class, have probabilities that add up to one.
    assert np.allclose((10**model.follows).sum(1), 1)
    total = class_lm.score_texts(docs, held_out()).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    perplexity, by_counts = 10 ** (-total[0] / total[2]), 10 ** (-total[1] / total[2])
    # A reader who knows the grammar faces 2, 40, 40 and 40 equal choices: 19 on average.
    assert perplexity < 25 < 50 < by_counts


def test_a_word_joins_the_class_that_its_neighbours_expect():
    table = np.zeros((class_lm.GROUPS, class_lm.GROUPS))
    table[np.arange(63), np.arange(1, 64)] = 1000  # each class is followed by the next one
    after, before = [5, 9], [class_lm.GROUPS + 3, class_lm.GROUPS + 7]
    context = np.array([after[0], before[0], after[1], before[1]])
    assert class_lm.best_classes(context, np.array([2, 2, 7, 7]), np.array([0, 2]), table).tolist() == [4, 8]


def test_every_word_that_occurs_twice_has_a_class(spark, make_docs):
    # More words than are clustered in rounds.
    docs = make_docs([(i, " ".join(f"word{k}" for k in range(2500)) + f" once{i}") for i in range(2)])
    classes = class_lm.train(docs, class_lm.word_counts(docs)).classes
    assert len(classes.counts) == 2503 and ((classes.group < class_lm.CLASSES) == (classes.counts > 1)).all()


def test_long_batches_need_little_memory():
    class Texts:
        """Hands back the function that tasks run."""

        def select(self, *columns):
            return self

        def mapInArrow(self, run, kinds):
            return run

    # Made-up texts: 4,000 with 1,000 words each.
    places = np.random.default_rng(1).integers(0, 50_000, 4_000_000).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), 4000, [None, pa.py_buffer(np.arange(0, 16_000_001, 4000, np.int32)), pa.py_buffer(places)])
    batch = pa.RecordBatch.from_arrays([words, pa.array([[]] * 4000, pa.list_(pa.int64()))], ["words", "rare"])
    known = np.arange(50_000)
    vocabulary = class_lm.Vocabulary(known.astype(np.uint64), known + 1, np.minimum(known, class_lm.CLUSTERED).astype(np.int32))
    run = class_lm.word_contexts(Texts(), vocabulary, np.arange(class_lm.SYMBOLS) % class_lm.GROUPS)
    tracemalloc.start()
    met = sum(sum(part.column(2).to_numpy()) for part in run(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert met == 2 * np.count_nonzero(places >= class_lm.CLUSTERED)
    assert peak < 250_000_000
