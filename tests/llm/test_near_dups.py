import itertools
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import near_dups
from tessera.llm.common import string_bytes
from tessera.llm.components import connected
from tessera.llm.near_dups import multiset_similarity, near_duplicates, signatures


def shingles(text, words=5):
    found = text.split()
    return Counter(tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1))))


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def edited(drawn, text, share):
    return " ".join(f"new{drawn.random()}" if drawn.random() < share else w for w in text.split())


def texts(drawn):
    base = [" ".join(drawn.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (3, 8, 60, 200, 500, 900)]
    return base + [edited(drawn, t, s) for t in base for s in (0, 0.004, 0.01, 0.03, 0.2)] + [b * 4 for b in ("x y ", "x y z ", "la ")]


def test_similarity_is_that_of_multisets():
    pool = texts(random.Random(1))
    pairs = list(itertools.product(pool, pool))
    got = multiset_similarity(pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs]), 5)
    assert np.allclose(got, [similarity(a, b) for a, b in pairs])


def test_registers_agree_as_often_as_shingles():
    drawn = random.Random(4)
    word = [f"w{i}" for i in range(400)]
    a = " ".join(word[:300] + word[:100] * 3)
    b = " ".join(word[:300] + word[:100] * 1 + word[300:])
    got = signatures(*string_bytes(pa.array([a, b, "", a])), registers=4096)
    assert abs((got[0] == got[1]).mean() - similarity(a, b)) < 0.03
    assert (got[0] == got[3]).all() and np.isinf(got[2]).all()
    assert drawn


def test_classes_are_what_links_connect(make_docs):
    drawn = random.Random(9)
    pool = texts(drawn) + [None, "", "", " "]
    chain = [" ".join(f"c{i}" for i in range(300))]
    for _ in range(8):  # each is close to the one before, the ends are not close
        words = chain[-1].split()
        chain.append(" ".join(words[18:] + [f"d{drawn.random()}" for _ in range(18)]))
    hub = " ".join(f"h{i}" for i in range(400))
    star = [hub] + [edited(drawn, hub, 0.015) for _ in range(60)]
    rows = list(enumerate(pool + chain + star + pool[:3]))
    sets = {i: (t or "") for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(sets, 2):
        if sets[i] == sets[j] or similarity(sets[i], sets[j]) >= 0.8:
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    got = {r.doc_id: r.class_id for r in near_duplicates(make_docs(rows)).collect()}
    assert got == {i: root(i) for i in sets}


def test_links_inside_a_crowd_around_one_template(make_docs):
    # Without a partner, texts are 0.79 alike; partners share five of their own words and are 0.816 alike.
    template = [f"t{i}" for i in range(300)]
    own = lambda i, n: [f"own{i}-{k}" for k in range(n)]
    rows = [(i, " ".join(template + own(i, 39))) for i in range(3000)]
    rows += [(3000 + i, " ".join(template + own(i, 5) + own(3000 + i, 34))) for i in range(600)]
    assert similarity(rows[0][1], rows[1][1]) < 0.8 <= similarity(rows[0][1], rows[3000][1])
    got = {r.doc_id: r.class_id for r in near_duplicates(make_docs(rows)).collect()}
    assert got == {i: i % 3000 for i in range(3600)}


def patchwork(size=23, partners=100):
    """Made-up texts of one template and six passages that many others have too.

    The first ``size * size`` have one passage in common at most; each partner takes two from one of them, and has four of its own.
    """
    drawn = random.Random(5)
    template = [f"t{i}" for i in range(384)]
    picks = [[(a * i + b) % size for i in range(6)] for a in range(size) for b in range(size)]
    picks += [picks[k][:2] + [size + k] * 4 for k in drawn.sample(range(len(picks)), partners)]
    return [(n, " ".join(template + [f"p{i}-{v}-{k}" for i, v in enumerate(own) for k in range(10)])) for n, own in enumerate(picks)]


def linked(rows):
    """The lowest id that each text is connected to."""
    sets = [set(shingles(t)) for _, t in rows]
    low = list(range(len(rows)))
    for i, j in itertools.combinations(low[:], 2):
        shared = len(sets[i] & sets[j])
        if shared >= 0.8 * (len(sets[i]) + len(sets[j]) - shared) and low[i] != low[j]:
            old, new = max(low[i], low[j]), min(low[i], low[j])
            low = [new if x == old else x for x in low]
    return dict(enumerate(low))


@pytest.mark.parametrize("block", [near_dups.BLOCK_SHINGLES, 30_000])
def test_links_between_texts_that_share_only_common_passages(make_docs, monkeypatch, block):
    monkeypatch.setattr(near_dups, "BLOCK_SHINGLES", block)
    rows = patchwork()
    got = {r.doc_id: r.class_id for r in near_duplicates(make_docs(rows)).collect()}
    assert got == linked(rows)


def test_links_that_no_bucket_holds(make_docs):
    # With one band most pairs share no bucket.
    words = lambda name, n: [f"{name}-{k}" for k in range(n)]
    hub = words("hub", 200)
    rows = [hub, *[hub[:170] + words(f"end{i}", 30) for i in range(20)]]
    for i in range(60):
        rows += [words(f"a{i}", 100), words(f"a{i}", 92) + words(f"b{i}", 8)]
    rows = [(i, " ".join(r)) for i, r in enumerate(rows)]
    found = near_dups.labelled(make_docs(rows), registers=6, bands=1).collect()
    first = {}
    for r in sorted(found, key=lambda r: r.doc_id):
        first.setdefault(r.label, r.doc_id)
    assert {r.doc_id: first[r.label] for r in found} == linked(rows)


def test_groups_are_compared_once(make_docs, monkeypatch):
    plans = []

    def join_links(edges):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return connected(edges)

    monkeypatch.setattr(near_dups, "connected", join_links)
    near_dups.labelled(make_docs([(1, "a b c d e f"), (2, "a b c d e f g")]))
    # Links are read several times while classes form, so they must come from files.
    assert len(plans) == 2 and all("parquet" in p and "FlatMapGroupsInArrow" not in p for p in plans)


def test_few_shared_shingles_take_little_memory():
    sets = [np.arange(k, k + 300) for k in range(0, 200, 10)]
    tracemalloc.start()
    shared = near_dups.shared_shingles(np.concatenate(sets), np.full(len(sets), 300), len(sets), 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    others = ~np.eye(len(sets), dtype=bool)
    assert (shared == [[len(np.intersect1d(a, b)) for b in sets] for a in sets])[others].all()
    assert peak < 2_000_000


def test_no_documents(make_docs):
    assert near_duplicates(make_docs([])).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(201, 200), (200, 201)]
    got = defaultdict(set)
    for r in connected(spark.createDataFrame(edges, "a long, b long")).collect():
        got[r.label].add(r.node)
    assert got == {0: set(range(41)), 100: set(range(100, 160)), 200: {200, 201}}
