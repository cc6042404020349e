import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.quality import score_quality, statistics


def good(drawn):
    return ". ".join(" ".join(drawn.choice(["the", "river", "runs", "past", "old", "mill", "town"]) + drawn.choice(["", "s", "ed"]) for _ in range(8)).capitalize() for _ in range(drawn.randrange(1, 30)))


def bad(drawn):
    return " ".join(drawn.choice(["BUY", "NOW", "WIN"]) + "!!" for _ in range(drawn.randrange(20, 200)))


def test_held_out_documents_are_told_apart(spark, make_docs):
    drawn = random.Random(2)
    rows = [(i, (good if i % 2 else bad)(drawn)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    scored = score_quality(make_docs(rows + [(900, None), (901, "")]), labels, F.col("doc_id") % 4 == 3).collect()
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 400]
    assert all(r.predicted == 1 for r in held)
    assert sum(r.predicted == r.doc_id % 2 for r in scored if r.doc_id < 400) >= 396
    assert len({r.score for r in scored if r.doc_id >= 900}) == 1


def test_without_labels_every_score_is_even(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {round(r.score, 6) for r in score_quality(make_docs([(1, "a"), (2, None)]), none, F.lit(False)).collect()} == {0.5}
    assert score_quality(make_docs([]), none, F.lit(False)).count() == 0


def test_statistics_do_not_depend_on_neighbours():
    texts = [b"", b"one two two", b"two\nthree!!", b"", "é".encode() * 9]
    together = statistics(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    for text, row in zip(texts, together):
        assert np.allclose(statistics(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0], row)
