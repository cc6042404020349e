"""Hard negatives against scoring every row with every anchor."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn
from tests.conftest import assert_same_bag

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, every):
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], k) for i, v, k in rows if i is not None and k is not None and usable(v)]
    out = []
    for a, va, ka in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, k) for i, v, k in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == ka][:5]:
            fit = [(i, -n) for n, i, k in scored if k != ka and 50 * -s <= 100 * -n <= 95 * -s]
            out += [(a, p, rank, i, -s, n) for rank, (i, n) in enumerate(fit[:3], 1)]
    return out


def clustered(seed, count):
    draw = random.Random(seed)
    centers = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    return [(i, [x + draw.gauss(0, 0.2) for x in centers[i % 8]], draw.randrange(3)) for i in range(count)]


def mined(spark, rows, every=10):
    return hn.mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0)


def test_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hn, "LEAF_ROWS", 30)
    monkeypatch.setattr(hn, "PAGE_ROWS", 40)
    monkeypatch.setattr(hn, "REQUESTS", 50)
    same = [(1000 + i, [0.5] * 6, i % 2) for i in range(120)]  # many copies, which no split point can part
    odd = [(2000, None, 1), (2010, [1.0, None], 1), (2020, [float("nan")] * 6, 1), (2030, [float("inf")] * 6, 1), (2040, [0.1] * 6, None), (None, [0.1] * 6, 1), (2050, [1.0], 1), (2060, [], 2), (2070, [0.0] * 6, 1)]
    rows = clustered(1, 400) + same + odd
    want = expected(rows, 10)
    assert len(want) > 200
    assert_same_bag(mined(spark, rows), want)


def test_far_leaves_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(hn, "LEAF_ROWS", 20)
    index = hn.build_index(hn.usable_rows(spark.createDataFrame(clustered(2, 600), SCHEMA), 256))
    rows = np.array([r.vector for r in index.rows.orderBy("vec_id").limit(40).collect()])
    best = np.square(rows).sum(1)
    flags = index.tree.leaves_within(rows, 0.9 * best, np.full(len(best), np.inf))
    assert 0 < flags.mean() < 0.5


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(0, None, None)], [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2)], [(0, [1.0], 1), (10, [-1.0], 1), (2, [-0.9], 2)]])
def test_few_rows(spark, rows):
    assert_same_bag(mined(spark, rows), expected(rows, 10))
