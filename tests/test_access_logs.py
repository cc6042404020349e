import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import access_logs as al
from tests.conftest import TABLE_SETS, assert_same_bag, assert_same_list, duck_rows, table_dir

CASES = [
    (al.log_status_counts, al.STATUS_COUNTS_SQL),
    (al.log_method_counts, al.METHOD_COUNTS_SQL),
    (al.log_largest_response, al.LARGEST_RESPONSE_SQL),
    (al.log_top_resource, al.TOP_RESOURCE_SQL),
    (al.log_busiest_days, al.BUSIEST_DAYS_SQL),
    (al.log_top_hosts, al.TOP_HOSTS_SQL),
    (al.log_busiest_hours, al.BUSIEST_HOURS_SQL),
    (al.log_404_per_day, al.NOT_FOUND_PER_DAY_SQL),
]


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_parse_matches_sql(spark, tables):
    src = table_dir(tables)
    parsed = al._parsed(spark, src)
    assert tuple(parsed.columns) == al.PARSED_COLUMNS
    assert_same_bag(parsed, duck_rows(src, al.PARSED_LOG_SQL))


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, tables, job, sql):
    src = table_dir(tables)
    assert_same_list(job(spark, src), duck_rows(src, sql))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_protocols(spark, tables):
    src = table_dir(tables)
    assert_same_bag(al.log_protocols(spark, src), duck_rows(src, al.PROTOCOLS_SQL))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_report_job_and_ingest(spark, tables):
    src = table_dir(tables)
    assert_same_bag(al.access_log_report(spark, src), duck_rows(src, al.REPORT_SQL))
    ingested = al.access_log_ingest(spark, src)
    assert ingested.count() == duck_rows(src, "SELECT count(*) FROM weblog_lines")[0][0]


def test_edge_lines(spark):
    # Made-up log lines covering the shapes the parser must accept or reject.
    lines = [
        '1.2.3.4 - - [01/jan/2023:00:00:01 +0100] "GET /a.html HTTP/1.1" 200 -',
        'h - 7 [29/FEB/2024:12:00:00 -0400] "POST /x?a=1,b=2" 404 12 "ref" "agent"',
        'h - 7 [29/Feb/2023:12:00:00 -0400] "GET /x HTTP/1.1" 200 5',
        'h - 7 [01/Jan/2023:12:00:00 -0400] "GET /x HTTP/1.1" 99999999999 5',
        'h - 7 [01/Jan/2023:12:00:00 -0400] "GET /x HTTP/1.1" 200',
        "",
        'h  - 7 [01/Jan/2023:12:00:00 -0400] "GET /x HTTP/1.1" 200 5',
    ]
    df = spark.createDataFrame([("f", v) for v in lines], "file_name string, value string")
    rows = al.parse_access_log(df).collect()
    assert [r.is_valid for r in rows] == [True, True, False, False, False, False, False]
    first, second = rows[0], rows[1]
    assert first.ts == dt.datetime(2023, 1, 1, 0, 0, 1) and first.size is None
    assert first.identity is None and first.user_id is None and first.protocol == "HTTP/1.1"
    assert second.protocol is None and second.resource == "/x?a=1,b=2" and second.user_id == "7"
    assert all(r.host is None and r.ts is None for r in rows[2:])
    assert all(r.line == v for r, v in zip(rows, lines))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_parse_quality(spark, tables):
    src = table_dir(tables)
    assert_same_bag(al.log_parse_quality(spark, src), duck_rows(src, al.PARSE_QUALITY_SQL))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_each_report_equals_single_report(spark, tables):
    src = table_dir(tables)
    parsed = al._parsed(spark, src)
    combined = al.all_report_counts(parsed)
    for name in al.REPORT_NAMES:
        single = al.report_counts(parsed, name).collect()
        assert_same_bag(combined.where(combined.report == name), [tuple(r) for r in single])


def _python_sessions(rows, gap_seconds=1800):
    """Brute-force visits: sort each host's request times and cut at gaps over the limit."""
    by_host = {}
    for host, ts in rows:
        by_host.setdefault(host, []).append(ts)
    out = []
    for host, times in by_host.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if n and (t - prev).total_seconds() > gap_seconds:
                out.append((host, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((host, start, prev, n))
    return out


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_sessions_match_brute_force_and_sql(spark, tables):
    src = table_dir(tables)
    got = al.log_sessions(spark, src)
    valid = al._parsed(spark, src).where("is_valid").select("host", "ts").collect()
    assert_same_bag(got, _python_sessions([tuple(r) for r in valid]))
    assert_same_bag(got, duck_rows(src, al.SESSIONS_SQL))


def test_sessions_across_bucket_boundaries(spark):
    # Made-up request times around the 30-minute bucket edges.
    base = dt.datetime(2023, 1, 1, 0, 0, 0)
    minutes = [0, 29, 58, 87, 118, 149.5, 150, 400, 430]
    rows = [("h", base + dt.timedelta(minutes=m)) for m in minutes] + [("g", base), ("g", base)]
    parsed = spark.createDataFrame(rows, "host string, ts timestamp").withColumn("is_valid", F.lit(True))
    got = sorted((r.host, r.n_requests) for r in al.sessions(parsed).collect())
    assert got == sorted([(h, n) for h, _, _, n in _python_sessions(rows)])
    # Gaps of 29, 29, 29, 31, 31.5, 0.5, 250 and 30 minutes: visits of 4, 1, 2 and 2 requests.
    assert got == [("g", 2), ("h", 1), ("h", 2), ("h", 2), ("h", 4)]


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_filing_lag(spark, tables):
    src = table_dir(tables)
    got = al.log_filing_lag(spark, src)
    assert_same_bag(got, duck_rows(src, al.FILING_LAG_SQL))
    lags = {r.lag_days for r in got.collect()}
    assert 0 in lags


def test_parameter_variants(spark):
    src = table_dir("odd")
    by_year = al.log_busiest_days(spark, src, with_year=True)
    assert by_year.columns == ["day", "month", "year", "count"]
    merged = {(r.day, r.month): r["count"] for r in al.log_busiest_days(spark, src).collect()}
    summed = {}
    for r in by_year.collect():
        summed[(r.day, r.month)] = summed.get((r.day, r.month), 0) + r["count"]
    assert summed == merged
    by_count = [r["count"] for r in al.log_status_counts(spark, src, by_count=True).collect()]
    assert by_count == sorted(by_count, reverse=True)
    top3 = al.log_top_resource(spark, src, k=3).collect()
    full = duck_rows(src, al.TOP_RESOURCE_SQL.replace("LIMIT 1", "LIMIT 3"))
    assert [tuple(r) for r in top3] == full


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_visit_report(spark, tables):
    src = table_dir(tables)
    assert_same_bag(al.log_visit_report(spark, src), duck_rows(src, al.VISIT_REPORT_SQL))


def test_visit_report_median_edges(spark):
    import statistics

    # Made-up visits: lengths 10, 20, 30, 40 s on one day and a single 5 s visit on another.
    base = dt.datetime(2023, 1, 1, 8, 0, 0)
    rows = [("h", base, base + dt.timedelta(seconds=s)) for s in (40, 10, 30, 20)]
    rows.append(("h", base + dt.timedelta(days=1), base + dt.timedelta(days=1, seconds=5)))
    visits = spark.createDataFrame(rows, "host string, session_start timestamp, session_end timestamp")
    got = {r.day: (r.n_visits, r.median_seconds, r.longest_seconds) for r in al.visit_report(visits).collect()}
    assert got[dt.date(2023, 1, 1)] == (4, statistics.median([10, 20, 30, 40]), 40.0)
    assert got[dt.date(2023, 1, 2)] == (1, 5.0, 5.0)
