import math
import random
from collections import Counter

import numpy as np

from tessera.llm.fingerprints import LEVELS, PLAIN, WINDOW, entropy_ranks, features, similarity, with_fingerprint


def words(drawn, count):
    return " ".join("".join(drawn.choices("abcdefghij", k=6)) for _ in range(count))


def level(window):
    """What a window lacks to full entropy, in steps of half a unit."""
    return int(sum(round((c * math.log2(c) - (c - 1) * math.log2(max(c - 1, 1))) * 65536) for n in Counter(window).values() for c in range(1, n + 1))) >> 15


def test_equal_texts_agree_and_others_are_ranked(make_docs):
    drawn = random.Random(8)
    a, b = words(drawn, 300), words(drawn, 300)
    rows = [(1, a), (2, b), (3, a[:1400] + b[:700]), (4, a), (5, None), (6, ""), (7, "short"), (8, "é" * 5000)]
    docs = make_docs(rows)
    got = {r.doc_id: r.fingerprint for r in with_fingerprint(docs, entropy_ranks(docs)).collect()}
    assert got[1] == got[4] and got[5] == got[6] == ""
    assert similarity(got[1], got[4]) == 1 and similarity(got[1], got[5]) == 0
    assert similarity(got[1], got[2]) < 0.1 < 0.5 < similarity(got[1], got[3]) < 1
    assert with_fingerprint(make_docs([]), entropy_ranks(make_docs([]))).count() == 0


def test_ranks_follow_how_rare_an_entropy_is(make_docs):
    drawn = random.Random(3)
    texts = [None, "", "x" * 63, "-" * 200, "é" * 90] + [words(drawn, n) for n in (9, 10, 40, 200)]
    found = Counter()
    for text in texts:
        held = (text or "").encode()
        found.update(level(held[k : k + WINDOW]) for k in range(len(held) - WINDOW + 1))
    ranks = entropy_ranks(make_docs(list(enumerate(texts))))
    assert sorted(ranks) == list(range(LEVELS))
    assert sorted(range(LEVELS), key=lambda x: ranks[x]) == sorted(range(LEVELS), key=lambda x: (x >= PLAIN, found[x], x))
    assert entropy_ranks(make_docs([])) == list(range(LEVELS))


def test_a_window_of_the_rarest_kind_is_a_feature():
    text = words(random.Random(5), 100).encode()
    hashes = lambda held, ranks: features(np.frombuffer(held, np.uint8), np.array([0, len(held)]), ranks)[0].tolist()
    levels = [level(text[k : k + WINDOW]) for k in range(len(text) - WINDOW + 1)]
    single = [k for k, x in enumerate(levels) if levels.count(x) == 1]
    assert single
    for k in single:
        ranks = np.arange(1, LEVELS + 1)
        ranks[levels[k]] = 0
        assert hashes(text[k : k + WINDOW], ranks)[0] in hashes(text, ranks)
