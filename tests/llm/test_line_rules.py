import random
import re
from collections import Counter

import pytest

from tessera.llm.line_rules import apply_rules

ODD = [None, "", " ", "\n\n", "one", "a b c a b c", "a b c\na b c\n\n \na b c", "x  y\tz\x0bx y z", "é|ü <*> $%&#\r\né|ü",
       "a a a a a", "word " * 3000, "b\xa0c b\xa0c"]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_statistics_equal_a_plain_reading(make_docs):
    drawn = random.Random(5)
    texts = ODD + ["".join(drawn.choice("ab cd\n|") for _ in range(drawn.randrange(200))) for _ in range(80)]
    for r in apply_rules(make_docs(list(enumerate(texts)))).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == brute(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])


def test_menus_go_and_copies_stay(make_docs):
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(200))
    menu = " | ".join(f"item{k}" for k in range(60))
    rows = [(i, f"{prose(i)}\n  {menu.upper()} ", "a") for i in range(30)]  # long prose with the menu
    rows += [(100 + i, f"{menu}\nw{i}", "a") for i in range(5)]  # little but the menu
    rows += [(200 + i, prose(999), "a") for i in range(40)]  # one text, copied
    rows += [(300, f"{menu}\nw", None), (300, f"{menu}\nw", None)]  # another host does not share it
    kept = {r.doc_id: r for r in apply_rules(make_docs(rows)).collect()}
    assert kept[0].clean_text == prose(0) and kept[0].kept
    assert not any(kept[100 + i].kept for i in range(5))
    assert all(kept[200 + i].kept and kept[200 + i].clean_text == prose(999) for i in range(40))
    assert kept[300].kept


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_little_or_nothing(make_docs, rows):
    assert [r.kept for r in apply_rules(make_docs(rows)).collect()] == [False] * len(rows)
