import hashlib
import random
from collections import Counter

import pytest

from tessera.llm import repeats
from tessera.llm.repeats import remove_repeats


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        left = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(left).hexdigest()))
    return out


@pytest.mark.parametrize("seed", range(2))
def test_repeated_strings_go_wherever_they_stand(make_docs, seed):
    drawn = random.Random(seed)
    new = lambda n: "".join(drawn.choice("abcdé \n") for _ in range(n))
    passage, block = new(500), new(150)
    texts = [None, "", "ab" * 400, "x" * 99, "x" * 100, "x" * 101, new(700), passage, passage[:90]]
    texts += [new(drawn.randrange(300)) + passage[drawn.randrange(200) : 200 + drawn.randrange(300)] + new(200) for _ in range(12)]
    texts += [new(100) + block + new(50) + block + block, new(60) + passage + passage[:130] + new(10)]
    near = list(new(1500))
    for _ in range(10):
        near[drawn.randrange(len(near))] = "#"
        texts.append("".join(near))
    texts += [texts[6], texts[6]]
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(make_docs(list(enumerate(texts))), 100).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 100)


def test_strings_around_a_common_passage_are_spread(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    monkeypatch.setattr(repeats, "RANGE_STRINGS", 5_000)
    received = []
    deal = repeats.strings_by_range
    monkeypatch.setattr(repeats, "strings_by_range", lambda *a: received.append(deal(*a)) or received[0])
    drawn = random.Random(8)
    new = lambda n: "".join(drawn.choice("abcdefgh ") for _ in range(n))
    passage, tail = new(150), new(80)
    texts = [new(60) + passage + new(60) for _ in range(300)] + [new(60) + passage + tail for _ in range(2)]
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(make_docs(list(enumerate(texts))), 100).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 100)
    sizes = Counter()
    for r in received[0].collect():
        sizes[r.range] += len(r.strings) // 8
    assert max(sizes.values()) < sum(sizes.values()) / 8


def test_no_documents(make_docs):
    assert remove_repeats(make_docs([])).count() == 0
