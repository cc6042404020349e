"""Server health from a stream: the same counts however the lines arrive."""

import glob
import os
import shutil
import tempfile

import pytest

from tessera.streaming import log_health, partial_counts
from tests.conftest import TABLE_SETS, assert_same_bag, duck_rows, table_dir


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_health_matches_sql_and_survives_restart(spark, tables):
    source = tempfile.mkdtemp(prefix="tessera-health-")
    shutil.copy(os.path.join(table_dir(tables), "weblog_lines.parquet"), source)
    want = duck_rows(source, log_health.HEALTH_SQL)
    for _ in range(2):
        assert_same_bag(log_health.log_health_stream(spark, source), want)


def test_batches_do_not_matter_and_an_added_file_costs_only_its_lines(spark, monkeypatch):
    source = tempfile.mkdtemp(prefix="tessera-health-parts-")
    table = os.path.join(source, "weblog_lines.parquet")
    lines = spark.read.parquet(os.path.join(table_dir("sf0.001"), "weblog_lines.parquet"))
    parts = lines.randomSplit([1.0] * 4, seed=3)
    for part in parts[:3]:
        part.coalesce(1).write.mode("append").parquet(table)
    counted = []
    health = log_health.server_health
    monkeypatch.setattr(log_health, "server_health", lambda df, window: counted.append(df.count()) or health(df, window))
    log_health.log_health_stream(spark, source, files_per_batch=1)
    assert len(counted) == 3 and sum(counted) == sum(p.count() for p in parts[:3])
    parts[3].coalesce(1).write.mode("append").parquet(table)
    got = log_health.log_health_stream(spark, source, files_per_batch=1)
    assert len(counted) == 4 and counted[3] == parts[3].count()
    assert_same_bag(got, duck_rows(table_dir("sf0.001"), log_health.HEALTH_SQL))


def test_a_replaced_file_starts_anew(spark):
    source = tempfile.mkdtemp(prefix="tessera-health-replaced-")
    spark.range(1).write.parquet(f"{source}/weblog_lines.parquet")
    first = partial_counts.stream_dirs(spark, "test", source, "weblog_lines")
    assert partial_counts.stream_dirs(spark, "test", source, "weblog_lines") == first
    for part in glob.glob(f"{source}/weblog_lines.parquet/*.parquet"):
        os.utime(part, (1_700_000_000, 1_700_000_000))
    assert partial_counts.stream_dirs(spark, "test", source, "weblog_lines") != first
