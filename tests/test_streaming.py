import glob
import os
import shutil
import tempfile

import pytest

from tessera.streaming import word_count as wc
from tests.conftest import assert_same_bag, duck_rows, table_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source_copy(request):
    """A private copy of a text table, so each run streams from its own folder."""
    folder = tempfile.mkdtemp(prefix="tessera-stream-src-")
    shutil.copy(os.path.join(table_dir(request.param), "text_lines.parquet"), folder)
    return folder


def test_batch_counts_equal_whole_table_and_survive_restart(spark, source_copy):
    want = duck_rows(source_copy, wc.WORD_COUNT_SQL)
    first = wc.text_word_count_stream(spark, source_copy)
    assert_same_bag(first, want)
    again = wc.text_word_count_stream(spark, source_copy)
    assert_same_bag(again, want)


def test_window_counts_match_buckets_and_survive_restart(spark, source_copy):
    want = duck_rows(source_copy, wc.WINDOW_WORD_COUNT_SQL)
    first = wc.text_window_word_count_stream(spark, source_copy)
    assert_same_bag(first, want)
    assert_same_bag(wc.text_window_word_count_stream(spark, source_copy), want)


def test_counts_are_per_batch_only(spark):
    folder = tempfile.mkdtemp(prefix="tessera-stream-batches-")
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    src = os.path.join(folder, "src")
    os.makedirs(src)
    # Made-up lines: the same word in two batches, and one batch with no words at all.
    for i, text in enumerate(["alpha beta", "alpha", "--"]):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.parquet(f"{src}/b{i}")
    lines = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    query = wc.start_batch_word_counts(lines, out, ckpt, interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    per_batch = spark.read.parquet(out).collect()
    alpha = sorted(r["count"] for r in per_batch if r.word == "alpha")
    assert alpha == [1, 1]
    assert_same_bag(wc.total_of_batches(spark, out), [("alpha", 2), ("beta", 1)])


def test_watermark_keeps_late_lines_within_the_delay(spark):
    import datetime as dt

    folder = tempfile.mkdtemp(prefix="tessera-stream-late-")
    src, out, ckpt = (os.path.join(folder, d) for d in ("src", "out", "ckpt"))
    base = dt.datetime(2024, 5, 6, 8, 0, 0)
    # Made-up lines in three files: the second file carries a line 5 minutes late and one
    # 30 minutes late (behind the 10-minute watermark once the first file is processed);
    # the third adds to a window first seen in the first file.
    batches = [
        [(base, "early"), (base + dt.timedelta(minutes=20), "now")],
        [(base + dt.timedelta(minutes=15), "late"), (base + dt.timedelta(minutes=-10), "toolate")],
        [(base + dt.timedelta(minutes=20, seconds=2), "now")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "received_at timestamp, value string").coalesce(1).write.parquet(f"{src}/b{i}")
        # The file source takes files in modification-time order; make that order explicit.
        for part in glob.glob(f"{src}/b{i}/*.parquet"):
            os.utime(part, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    lines = spark.readStream.schema("received_at timestamp, value string").option(
        "maxFilesPerTrigger", 1
    ).parquet(f"{src}/*")
    query = wc.start_window_word_counts(wc.window_word_counts(lines), out, ckpt, interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    words = {r.word: r["count"] for r in wc.latest_window_counts(spark, out).collect()}
    # Lines within the delay are always counted, and a window's count carries across batches.
    # Spark may or may not count a line behind the watermark, so "toolate" is not asserted.
    assert {k: v for k, v in words.items() if k != "toolate"} == {"early": 1, "now": 2, "late": 1}


@pytest.mark.parametrize("job", [wc.text_word_count_stream, wc.text_window_word_count_stream])
def test_counts_follow_the_tables_files(spark, job):
    source = tempfile.mkdtemp(prefix="tessera-stream-parts-")
    table = os.path.join(source, "text_lines.parquet")

    def add(value, when):  # made-up lines
        rows = spark.sql(f"SELECT 'a.txt' AS file_name, TIMESTAMP '{when}' AS received_at, '{value}' AS value")
        rows.coalesce(1).write.mode("append").parquet(table)

    def totals():
        return {r["word"]: r["n"] for r in job(spark, source).groupBy("word").agg({"count": "sum"}).toDF("word", "n").collect()}

    add("one two", "2024-05-06 12:00:00")
    add("two", "2024-05-06 12:00:01")
    assert totals() == {"one": 1, "two": 2}
    # An added file counts as well, though its line is hours older than those counted before.
    add("three", "2024-05-06 08:00:00")
    assert totals() == {"one": 1, "two": 2, "three": 1}
    assert totals() == {"one": 1, "two": 2, "three": 1}
    spark.createDataFrame([("a.txt", "four")], "file_name string, value string").selectExpr(
        "file_name", "TIMESTAMP '2024-05-06 12:00:00' AS received_at", "value"
    ).write.mode("overwrite").parquet(table)
    assert totals() == {"four": 1}
