import random
import string

import pytest

from pyspark.sql import functions as F

from tessera.llm.line_dedup import drop_common_lines, dropped_lines

WHITE = " \t\n\x0b\x0c\r"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute(texts, least, keep_first):
    key = lambda line: line.strip(WHITE).translate(FOLD)
    found = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            found.setdefault(key(line), set()).add(i)
    out = []
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        gone = lambda x: key(x) and len(found[key(x)]) >= least and not (keep_first and min(found[key(x)]) == i)
        left = [x for x in lines if not gone(x)]
        out.append((len(lines), len(lines) - len(left), "\n".join(left)))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_go(make_docs, keep_first):
    drawn = random.Random(7)
    pool = ["Menu", " menu\t", "É", "é", "", "  ", "a b", "A B ", "x", "\x0bx\r", "ß\xa0"] + [f"own {i}" for i in range(60)]
    texts = [None, "", "\n", "menu\n" * 300] + ["\n".join(drawn.choices(pool, k=drawn.randrange(1, 90))) for _ in range(40)]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_common_lines(make_docs(list(enumerate(texts))), keep_first=keep_first).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 10, keep_first)


def test_repeated_ids_count_once_and_nothing_gives_nothing(make_docs):
    assert drop_common_lines(make_docs([])).count() == 0
    assert {r.n_dropped for r in drop_common_lines(make_docs([(1, "same")] * 12)).collect()} == {0}


@pytest.mark.parametrize("keep_first", [False, True])
def test_the_number_of_salts_does_not_matter(make_docs, keep_first):
    rows = [(i if i % 9 else None, f"Menu\nown {i}\nten {i % 30}\nmenu") for i in range(300)]
    docs = make_docs(rows).select("doc_id", "text", F.xxhash64("text").alias("same"))
    found = [
        sorted(map(repr, dropped_lines(docs, keep_first=keep_first, lines_per_salt=n).collect())) for n in (7, 10_000)
    ]
    assert found[0] == found[1] and len(found[0]) == 300 - keep_first
