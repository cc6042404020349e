"""The access-log archive and daily host summaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.partitioning import persisted
from tessera.plans import log_archive as la
from tessera.plans.access_logs import parse_access_log, valid_requests
from tessera.session import fresh_path
from tests.conftest import TABLE_SETS, assert_same_bag, duck_rows, table_dir


def log_lines(spark, rows):
    """Made-up log lines from (file day, host, request date) rows."""
    lines = [
        (f"logs/web001/access-{filed}.log", f'{host} - - [{dt.date.fromisoformat(day):%d/%b/%Y}:10:00:00 -0400] "GET /a HTTP/1.1" 200 5')
        for filed, host, day in rows
    ]
    return spark.createDataFrame(lines, "file_name string, value string")


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_archive_matches_sql(spark, tables):
    assert_same_bag(la.log_daily_archive(spark, table_dir(tables)), duck_rows(table_dir(tables), la.ARCHIVED_DAYS_SQL))


def test_late_lines_join_stored_dates_and_loads_repeat(spark):
    rows = [("20230131", "a", "2023-01-31"), ("20230131", "a", "2023-01-31"), ("20230202", "b", "2023-01-31"),
            ("20230202", "b", "2023-02-02"), ("20231301", "c", "2023-01-31")]
    folder, table = fresh_path(spark, "test-archive"), "access_archive.test_days"
    archive = la.archive_log(log_lines(spark, rows), folder, table)
    want = [(dt.date(2023, 1, 31), 3, 1, 2), (dt.date(2023, 2, 2), 1, 0, 1)]
    assert_same_bag(la.archived_days(archive), want)
    assert_same_bag(spark.read.parquet(f"{folder}/set_aside"), [("logs/web001/access-20231301.log", 1)])

    def files():
        return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}

    # A corrected delivery for February: its late line is gone and a new date has come.
    before = files()
    corrected = valid_requests(parse_access_log(log_lines(spark, [("20230202", "b", "2023-02-02"), ("20230203", "d", "2023-02-03")])))
    la.load_month(table, corrected, "2023-02")
    want = [(dt.date(2023, 1, 31), 2, 0, 1), (dt.date(2023, 2, 2), 1, 0, 1), (dt.date(2023, 2, 3), 1, 0, 1)]
    assert_same_bag(la.archived_days(spark.table(table)), want)
    kept = {f for f in before if "load_month=2023-01" in f}
    assert kept and kept <= files()


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_reach_is_within_five_percent(spark, tables):
    exact = {r[0]: r[1:] for r in duck_rows(table_dir(tables), la.AUDIENCE_REACH_SQL)}
    got = la.log_audience_reach(spark, table_dir(tables))
    assert got.columns == ["log_date", "hosts_1_day", "hosts_7_days", "hosts_30_days"]
    rows = {r[0]: r[1:] for r in got.collect()}
    assert rows.keys() == exact.keys()
    for day, counts in rows.items():
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(counts, exact[day])), (day, counts, exact[day])


def test_summaries_take_later_lines_and_answer_any_period(spark):
    first = [("20230101", f"h{i}", "2023-01-01") for i in range(40)]
    later = [("20230103", f"h{i}", "2023-01-02") for i in range(30, 60)] + first[:5]
    table = "access_archive.test_hosts"
    la.summarise_hosts(log_lines(spark, first), table)
    more = la.host_summaries(valid_requests(parse_access_log(log_lines(spark, later))))
    for _ in range(2):  # the second time changes nothing
        la.add_summaries(table, more)
        summaries = spark.table(table)
        assert summaries.count() == 2
        assert abs(la.hosts_between(summaries, dt.date(2023, 1, 1), dt.date(2023, 1, 1)) - 40) <= 1
        assert abs(la.hosts_between(summaries, dt.date(2023, 1, 1), dt.date(2023, 1, 5)) - 60) <= 2
    assert la.hosts_between(summaries, dt.date(2024, 1, 1), dt.date(2024, 2, 1)) == 0


def test_summaries_err_little_on_many_hosts(spark):
    hosts = spark.range(200_000).select(F.concat(F.lit("h"), "id").alias("host"), F.expr("TIMESTAMP '2023-01-01 10:00:00' + make_interval(0, 0, 0, id % 40)").alias("ts"))
    with persisted(la.host_summaries(hosts)) as summaries:
        assert abs(la.hosts_between(summaries, dt.date(2023, 1, 1), dt.date(2023, 1, 20)) / 100_000 - 1) < 0.03
