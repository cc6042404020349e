import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import assign_sequences, nonnegative_least_squares, pack_documents


def test_least_squares_recovers_a_nonnegative_solution():
    drawn = np.random.default_rng(3)
    a = drawn.random((30, 80)).round()
    x = nonnegative_least_squares(a, a @ np.where(drawn.random(80) < 0.1, 3.0, 0))
    assert x.min() >= 0 and np.allclose(a @ x, a @ x.clip(0))
    gain = a.T @ (a @ np.zeros(80))
    assert gain.shape == (80,)
    b = drawn.normal(size=30)
    x = nonnegative_least_squares(a, b)
    gain = a.T @ (b - a @ x)  # at the optimum no unused column helps and used ones are balanced
    assert gain.max() < 1e-6 and np.abs(gain[x > 0]).max(initial=0) < 1e-6


@pytest.mark.parametrize("seed", range(4))
def test_sequences_are_full_but_never_too_long(seed):
    lengths = np.random.default_rng(seed).integers(1, 2049, 3000)
    totals = np.bincount(assign_sequences(lengths, 2048, 16), lengths)
    assert totals.max() <= 2048 and totals.min() > 0
    # No two pieces longer than half a sequence can share one.
    assert len(totals) <= 1.04 * max(lengths.sum() / 2048, (lengths > 1024).sum()) + 1


def test_every_id_lies_in_one_piece(make_docs):
    drawn = random.Random(6)
    texts = [None, "", "<|endoftext|>", "one <|endoftext|>\n two", "a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "it's 12\n\n  é ß 漢字", "x" * 9000] + [
        " ".join(drawn.choice(["the", "river", "Über", "1999", "\n", "zzxq"]) for _ in range(drawn.randrange(4000))) for _ in range(40)
    ]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in pack_documents(make_docs(list(enumerate(texts)))).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        end = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (end, len(ids))
            end += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : end].tobytes())
        assert end == len(ids)
    for spans in filled.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048


def test_repeated_rows_and_no_rows(make_docs):
    assert pack_documents(make_docs([])).count() == 0
    rows = pack_documents(make_docs([(1, "same"), (1, "same")])).collect()
    assert sorted(r.offset for r in rows) == [0, rows[0].length]
