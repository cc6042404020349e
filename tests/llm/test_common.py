"""Stored steps: what they leave on disk."""

import os
import time

from pyspark.sql import functions as F

from tessera.llm.common import stored


def shuffle_files(spark):
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {path for path in found.mkString("\n").split("\n") if "shuffle_" in path}


def size_of(df):
    return sum(os.path.getsize(path.removeprefix("file://")) for path in df.inputFiles())


def test_a_stored_step_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = stored(spark.range(1000).groupBy(F.col("id") % 100).count(), "test-counts")
    # Spark deletes them in the background.
    deadline = time.time() + 10
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(r["count"] for r in counts.collect()) == [10] * 100


def test_stored_texts_are_packed_tightly(spark, tmp_path):
    # Made-up texts of hexadecimal digits, which hold half a byte each.
    texts = spark.range(2000).select(F.sha2(F.col("id").cast("string"), 512).alias("text"))
    texts.write.option("compression", "snappy").parquet(str(tmp_path / "plain"))
    assert size_of(stored(texts, "test-texts")) < 0.7 * size_of(spark.read.parquet(str(tmp_path / "plain")))
