"""Every document operator on NULLs, repeats, ties, very long texts, clashing columns and no rows.

The texts are made up for the tests.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import fingerprints, licenses, line_dedup, line_rules, mixing, near_dups, packing, quality, repeats, sharding

PROSE = " ".join(f"word{i} and some plain prose" for i in range(30))
OTHER = " ".join(f"another{i * 7} story is told here" for i in range(30))
ROWS = [
    (1, PROSE, "a"), (1, PROSE, "a"), (1, OTHER, "b"), (None, PROSE + " end", None), (None, OTHER * 2, "a"),
    (2, None, None), (3, "", "b"), (4, " \n\t\n", "b"), (5, "long " * 60_000, "a"), (2**60 + 1, "é\x00\U0001f600", "b"),
]
CLASHING = ("row", "node", "same", "size", "label", "group", "bucket", "words", "chars", "class_id", "kept", "runs", "other_doc_id")
OPERATORS = {
    "packing": packing.pack_documents,
    "mixing": mixing.mix_plan,
    "fingerprints": lambda docs: fingerprints.with_fingerprint(docs, fingerprints.entropy_ranks(docs)),
    "line rules": line_rules.apply_rules,
    "line dedup": line_dedup.drop_common_lines,
    "repeats": repeats.remove_repeats,
    "quality": lambda docs: quality.score_quality(
        docs, docs.select("doc_id", F.lit(1).alias("quality")).distinct(), F.lit(False)
    ),
    "near-duplicates": near_dups.near_duplicates,
    "sharding": sharding.balanced_shards,
    "licences": licenses.scan_licenses,
}


def crowded(docs):
    """The table with columns named like those that the operators use themselves."""
    return docs.select("*", *[F.lit("x").alias(c) for c in CLASHING])


@pytest.mark.parametrize("name", OPERATORS)
def test_no_row_is_lost_or_doubled(make_docs, name):
    got = Counter(r.doc_id for r in OPERATORS[name](crowded(make_docs(ROWS))).select("doc_id").collect())
    want = Counter(r[0] for r in ROWS)
    if name == "packing":
        want[5] = got[5]  # the long text comes in several pieces
    assert got == want
    assert OPERATORS[name](crowded(make_docs([]))).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_they_get(spark, make_docs, name, stage):
    for rows in (ROWS, []):
        docs = crowded(make_docs(rows))
        got = stage(spark, docs, "")
        assert got.columns == docs.columns and got.count() <= 3 * len(rows)


def test_rows_of_one_id_lose_their_own_lines_only(make_docs):
    rows = [(i, "menu\nown %d" % i) for i in range(9)] + [(None, "menu\nnone"), (20, "menu\nfirst"), (20, "second\nmenu")]
    got = {r.kept_text for r in line_dedup.drop_common_lines(make_docs(rows)).collect()}
    assert got == {"own %d" % i for i in range(9)} | {"none", "first", "second"}


def test_one_document_of_each_class_stays(make_docs):
    got = near_dups.keep_one_of_each(make_docs(ROWS)).collect()
    texts = Counter(r.text for r in got)
    assert texts[PROSE] == 1 and texts[PROSE + " end"] == 0
    assert texts[OTHER] + texts[OTHER * 2] == 2
    assert texts["long " * 60_000] == 1 and len(got) == 7


def test_rows_without_id_lose_repeated_strings(make_docs):
    shared = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    got = repeats.remove_repeats(make_docs([(None, "head " + shared), (None, shared + " tail"), (3, "clean")])).collect()
    assert sorted(r.n_bytes - r.n_removed for r in got) == [5, 5, 5]
