"""Plan-shape checks over the read-only jobs: built-in expressions only, no all-pairs joins,
filters and column pruning reaching the scan."""

import inspect

import pytest

from tessera.plans import access_logs, census, matches, sales
from tests.conftest import table_dir

_WRITES = ("ingest", "export", "report", "inferred", "avro")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_for_one_product_pushes_the_filter(spark):
    plan = _plan(sales.sales_seller_ranks_for_product(spark, table_dir("sf0.001")))
    assert "PushedFilters: [EqualTo(product_id,0)" in plan


def test_log_reports_read_one_column_and_parse_once(spark):
    plan = _plan(access_logs.log_top_hosts(spark, table_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("regexp_replace") == 1 and "RLIKE" not in plan


def test_quota_share_aggregates_before_joining(spark):
    plan = _plan(sales.sales_quota_share(spark, table_dir("sf0.001")))
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:], "order rows must be aggregated below the join"


def test_year_filter_reaches_the_stored_typed_calls(spark):
    from tessera.plans import calls as fc

    src = table_dir("sf0.001")
    stored = fc.calls_ingest(spark, src)
    plan = _plan(fc.by_week(stored, 2018))
    assert "PushedFilters: [IsNotNull(IncidentDate), GreaterThanOrEqual(IncidentDate,2018-01-01" in plan
    assert "ReadSchema: struct<IncidentDate:timestamp>" in plan


def test_sessions_parse_once_and_window_hosts_over_segments(spark):
    plan = _plan(access_logs.log_sessions(spark, table_dir("sf0.001")))
    assert plan.count("FileScan") == 1 and plan.count("regexp_replace") == 1
    lines = plan.split("\n")
    # Per-host windows are ordered by a segment's first request time ("first").
    host_only = [i for i, l in enumerate(lines) if "Window [" in l and "windowspecdefinition(host#" in l
                 and ", first#" in l]
    assert host_only, "expected a per-host window over segments"
    below = "\n".join(lines[host_only[-1]:])
    assert "HashAggregate" in below, "the per-host window must run over aggregated segments"


def test_census_window_runs_over_section_sums(spark):
    plan = _plan(census.census_total_by_window(spark, table_dir("sf0.001")))
    lines = plan.split("\n")
    window_at = next(i for i, l in enumerate(lines) if "Window [sum(" in l)
    assert "keys=[desc_distrito" in "\n".join(lines[window_at:]) and "cod_dist_seccion" in "\n".join(lines[window_at:])


def test_raw_lines_are_dealt_out_only_on_request(spark):
    job = lambda: _plan(access_logs.log_top_hosts(spark, table_dir("sf0.001")))
    assert "RoundRobin" not in job()
    spark.conf.set("spark.tessera.parse.partitions", "4")
    try:
        assert "RoundRobinPartitioning(4)" in job()
    finally:
        spark.conf.unset("spark.tessera.parse.partitions")
