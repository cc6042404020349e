import zlib
from collections import defaultdict

import numpy as np

from pyspark.sql import functions as F
from tessera.llm.sharding import balanced_shards, difference


def test_difference_uses_each_shard_once_and_balances():
    sizes = np.zeros((200, 4), np.int64)
    sizes[:, 0] = np.random.default_rng(1).integers(1, 1000, 200)
    placed = difference(sizes)
    assert all(sorted(row) == [0, 1, 2, 3] for row in placed.tolist())
    totals = np.bincount(placed[:, 0], sizes[:, 0], 4)
    assert totals.max() - totals.min() <= 2


def test_shards_hold_every_row_and_keep_equal_texts_together(make_docs):
    rows = [(i, "word " * (i % 37)) for i in range(300)] + [(5, None), (5, None), (900, "é" * 50)]
    placed = balanced_shards(make_docs(rows).withColumn("shard", F.lit("other")), shards=3, groups_per_bucket=5, rows_per_block=20).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    shards_of, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in placed:
        shards_of[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in shards_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * sum(sizes.values())
    accent = next(r for r in placed if r.doc_id == 900)
    assert (accent.size, accent.text_crc32) == (101, zlib.crc32(("é" * 50).encode()))


def test_no_documents_give_no_shards(make_docs):
    assert balanced_shards(make_docs([])).count() == 0
