"""Access-log analytics: parse Common Log Format lines once, then count requests many ways,
cut each host's requests into visits, and measure how late lines reach their files.

Input: ``weblog_lines(file_name, value)``, one raw line per row (or a folder of log files read
with :func:`read_access_logs`).

A line is valid when it reads::

    host identity user [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD resource[ PROTOCOL]" status size

followed optionally by a space and anything (referrer, agent).  Month names are English and
case-insensitive; the time must be a real calendar time; the offset is ignored and the
written wall-clock time kept.  ``-`` for identity, user or size reads as NULL.  Invalid lines
are kept with ``is_valid = false`` and every parsed field NULL.

The parse evaluates the line pattern once per row (see :func:`parse_access_log`) instead of
once per field.  Every report is a partial-then-final aggregate, so a host that sends a
tenth of all traffic is pre-combined inside each map task; visits are cut without a window
over all of a host's requests (see :func:`sessions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import parse_date, parse_timestamp
from tessera.operators.aggregates import group_count
from tessera.operators.partitioning import spread
from tessera.operators.ranking import top_k
from tessera.session import output_path
from tessera.sources.readers import read_parquet, read_source, read_text
from tessera.sources.writers import write_parquet

# Common Log Format line: host, identity, user, [time offset], "method resource protocol?",
# status, size or '-', then optionally a space and anything.
LOG_LINE_PATTERN = (
    r"(?s)^([^ ]+) ([^ ]+) ([^ ]+) "
    r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\] "
    r'"([^ ]+) ([^ ]+)(?: ([^ ]+))?" ([0-9]+) ([0-9]+|-)(?: .*)?\z'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

PARSED_COLUMNS = (
    "file_name", "line", "host", "identity", "user_id", "ts",
    "method", "resource", "protocol", "status", "size", "is_valid",
)


def read_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a log folder as ``(file_name, value)`` lines, blank lines kept."""
    return read_text(spark, f"{folder.rstrip('/')}/*", with_file_name=True)


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse ``(file_name, value)`` lines into typed request fields plus ``is_valid``.

    The pattern runs once per line: ``regexp_replace`` rewrites a matching line into its
    fields joined by single spaces (which no field contains) and leaves any other line as it
    was, so "the result differs from the line" is the match test.  The fields are produced
    by a one-row ``inline`` generator; a later filter on ``is_valid`` cannot be pushed below
    it, so the pattern is never evaluated a second time inside the filter.
    """
    rewritten = F.regexp_replace("value", LOG_LINE_PATTERN, "$1 $2 $3 $4 $6 $7 $8 $9 $10")
    stage = lines.select("file_name", F.col("value").alias("line"), rewritten.alias("__r"))
    f = F.split("__r", " ", -1)
    size_text = F.get(f, 8)
    record = F.struct(
        (F.col("__r") != F.col("line")).alias("__matched"),
        F.get(f, 0).alias("host"),
        _dash_null(F.get(f, 1)).alias("identity"),
        _dash_null(F.get(f, 2)).alias("user_id"),
        parse_timestamp(F.get(f, 3), LOG_TIME_FORMAT).alias("ts"),
        F.get(f, 4).alias("method"),
        F.get(f, 5).alias("resource"),
        F.when(F.get(f, 6) != "", F.get(f, 6)).alias("protocol"),
        F.get(f, 7).try_cast("int").alias("status"),
        F.when(size_text != "-", size_text.try_cast("int")).alias("size"),
        size_text.alias("__size_text"),
    )
    fields = stage.select("file_name", "line", F.inline(F.array(record)))
    valid = F.coalesce(
        F.col("__matched")
        & F.col("ts").isNotNull()
        & F.col("status").isNotNull()
        & ((F.col("__size_text") == "-") | F.col("size").isNotNull()),
        F.lit(False),
    )
    checked = fields.withColumn("is_valid", valid)
    return checked.select(
        "file_name",
        "line",
        *[F.when(F.col("is_valid"), F.col(c)).alias(c) for c in PARSED_COLUMNS[2:-1]],
        "is_valid",
    )


def valid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("is_valid"))


# --- reports over parsed rows ----------------------------------------------------------------


def protocols(parsed: DataFrame) -> DataFrame:
    """Distinct protocols of valid requests; requests without one give a NULL row."""
    return valid_requests(parsed).select("protocol").distinct()


def counts_by(parsed: DataFrame, key: str, by_count: bool = False) -> DataFrame:
    """Valid requests per ``key``; key order, or count descending then key."""
    return group_count(valid_requests(parsed), [key], by_count)


def largest_response(parsed: DataFrame) -> DataFrame:
    """The resource and size of the single largest valid response (ties: smallest resource)."""
    sized = valid_requests(parsed).where(F.col("size").isNotNull()).select("resource", "size")
    return top_k(sized, [F.col("size").desc(), F.col("resource").asc()], 1)


def top_resources(parsed: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most requested resources with their counts (ties: resource ascending)."""
    counts = valid_requests(parsed).groupBy("resource").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("resource").asc()], k)


def _per_day(rows: DataFrame, with_year: bool) -> DataFrame:
    keys = [F.dayofmonth("ts").alias("day"), F.month("ts").alias("month")]
    if with_year:
        keys.append(F.year("ts").alias("year"))
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc()] + ([F.col("year").asc()] if with_year else [])
    return out.orderBy(*order, F.col("month").asc(), F.col("day").asc())


def busiest_days(parsed: DataFrame, with_year: bool = False) -> DataFrame:
    """Valid requests per (day of month, month); years merge unless ``with_year``."""
    return _per_day(valid_requests(parsed), with_year)


def not_found_per_day(parsed: DataFrame, with_year: bool = False) -> DataFrame:
    """Status-404 requests per (day of month, month), most first."""
    return _per_day(valid_requests(parsed).where(F.col("status") == 404), with_year)


def busiest_hours(parsed: DataFrame) -> DataFrame:
    """Valid requests per hour of the written time, busiest first."""
    return (
        valid_requests(parsed)
        .groupBy(F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("hour").asc())
    )


def top_hosts(parsed: DataFrame) -> DataFrame:
    """Valid requests per host, most frequent first, every host returned."""
    return counts_by(parsed, "host", by_count=True)


def parse_quality(parsed: DataFrame) -> DataFrame:
    """Per log file: lines, lines that failed to parse, and blank lines."""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("n_invalid"),
        F.count(F.when(F.col("line") == "", 1)).alias("n_blank"),
    )


def sessions(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per host: requests split wherever two consecutive requests of the host are more
    than ``gap_minutes`` apart.  One row per visit with its first and last request time and
    request count.

    Time is cut into buckets one gap long, so requests in one bucket always belong together and
    are combined per (host, bucket) before they are shuffled.  A per-host window then links the
    buckets; it is bounded by the time span, not by the number of requests.
    """
    gap = gap_minutes * 60 * 1_000_000
    t = F.unix_micros("ts")
    reqs = valid_requests(parsed).select("host", "ts", t.alias("t"), F.floor(t / gap).alias("b"))
    segments = reqs.groupBy("host", "b").agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n"),
    )
    along = Window.partitionBy("host").orderBy("first")
    prev_last = F.lag("last").over(along)
    starts = F.when(prev_last.isNull() | (F.col("first") - prev_last > gap), F.col("first"))
    linked = segments.withColumn("starts", starts).withColumn(
        "visit",
        F.last("starts", ignorenulls=True).over(
            along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return linked.groupBy("host", "visit").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("n").alias("n_requests"),
    ).select("host", "session_start", "session_end", "n_requests")


def visit_report(visits: DataFrame) -> DataFrame:
    """Per day of visit start: the number of visits and the median and longest visit length
    in seconds (the median of an even count is the mean of the two middle lengths).

    The median is exact without gathering a day's visits in one place: lengths are counted
    per (day, length), and a window over a day's distinct lengths finds the lengths at the
    middle positions from running counts.
    """
    lengths = visits.select(
        F.to_date("session_start").alias("day"),
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("seconds"),
    )
    counts = lengths.groupBy("day", "seconds").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy("day").orderBy("seconds")
    placed = counts.withColumns(
        {
            "upto": F.sum("n").over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("n").over(Window.partitionBy("day")),
        }
    )

    def length_at(position: Column) -> Column:
        covers = (F.col("upto") - F.col("n") < position) & (position <= F.col("upto"))
        return F.min(F.when(covers, F.col("seconds")))

    low = F.floor((F.col("total") + 1) / 2)
    high = F.floor((F.col("total") + 2) / 2)
    return placed.groupBy("day").agg(
        F.max("total").alias("n_visits"),
        ((length_at(low) + length_at(high)) / 2.0).alias("median_seconds"),
        F.max("seconds").cast("double").alias("longest_seconds"),
    )


# File names look like ".../<server>/access-YYYYMMDD.log": the server folder and the file day.
FILE_SERVER_PATTERN = r"([^/]+)/[^/]*$"
FILE_DAY_PATTERN = r"access-([0-9]{8})\.log$"


def filing_lag(parsed: DataFrame) -> DataFrame:
    """Valid lines per server folder and filing lag: days between the day in the file name and
    the request's own day (0 for a line filed on its day; NULL when the name has no possible day)."""
    named_day = parse_date(F.regexp_extract("file_name", FILE_DAY_PATTERN, 1), "yyyyMMdd")
    return (
        valid_requests(parsed)
        .select(
            F.regexp_extract("file_name", FILE_SERVER_PATTERN, 1).alias("server"),
            F.datediff(named_day, F.to_date("ts")).alias("lag_days"),
        )
        .groupBy("server", "lag_days")
        .agg(F.count(F.lit(1)).alias("count"))
    )


REPORT_NAMES = ("status", "method", "host", "resource", "hour", "day", "404_day")


def _report_key(report: str) -> tuple[Column | None, Column]:
    """Row filter and key expression (as text) of one long-form report."""
    day_key = F.format_string("%02d/%02d", F.dayofmonth("ts"), F.month("ts"))
    return {
        "status": (None, F.col("status").cast("string")),
        "method": (None, F.col("method")),
        "host": (None, F.col("host")),
        "resource": (None, F.col("resource")),
        "hour": (None, F.hour("ts").cast("string")),
        "day": (None, day_key),
        "404_day": (F.col("status") == 404, day_key),
    }[report]


def report_counts(parsed: DataFrame, report: str) -> DataFrame:
    """One report in long form: ``(report, key, count)`` with the key as text."""
    condition, key = _report_key(report)
    rows = valid_requests(parsed)
    if condition is not None:
        rows = rows.where(condition)
    return rows.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(report).alias("report"), "key", "count"
    )


def ingest(lines: DataFrame, path: str) -> DataFrame:
    """Parse lines, store the parsed table as Parquet at ``path`` (replacing it), read it back."""
    write_parquet(parse_access_log(lines), path)
    return read_parquet(lines.sparkSession, path)


def all_report_counts(parsed: DataFrame) -> DataFrame:
    """Every long-form report in one pass: each valid row emits one ``(report, key)`` pair per
    report it belongs to, and a single partial/final aggregate counts them all."""
    pairs = []
    for name in REPORT_NAMES:
        condition, key = _report_key(name)
        label = F.lit(name) if condition is None else F.when(condition, F.lit(name))
        pairs.append(F.struct(label.alias("report"), key.alias("key")))
    emitted = F.filter(F.array(*pairs), lambda p: p["report"].isNotNull())
    rows = valid_requests(parsed).select(F.inline(emitted))
    return rows.groupBy("report", "key").agg(F.count(F.lit(1)).alias("count"))


def write_reports(parsed: DataFrame, folder: str) -> DataFrame:
    """Write every count report, the protocol list and the largest response as tables.

    The count reports are computed in one pass and written partitioned by report, so
    ``folder/reports/report=<name>`` holds each report as its own table.  The returned long
    table is read back from those files.
    """
    spark = parsed.sparkSession
    reports = f"{folder}/reports"
    all_report_counts(parsed).write.mode("overwrite").partitionBy("report").parquet(reports)
    write_parquet(protocols(parsed), f"{folder}/protocols")
    write_parquet(largest_response(parsed), f"{folder}/largest_response")
    return spark.read.schema("key string, count bigint, report string").parquet(reports).select(
        "report", "key", "count"
    )


# --- jobs over a folder of source tables -----------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_source(spark, source_dir, "weblog_lines"))


def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_access_log(_lines(spark, source_dir))


def access_log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _lines(spark, source_dir)
    return ingest(lines, output_path(spark, source_dir, "access_log", "parsed"))


def access_log_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _lines(spark, source_dir)
    parsed = ingest(lines, output_path(spark, source_dir, "access_log_report", "parsed"))
    return write_reports(parsed, output_path(spark, source_dir, "access_log_report", "reports"))


def log_parse_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_quality(_parsed(spark, source_dir))


def log_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    return sessions(_parsed(spark, source_dir), gap_minutes)


def log_visit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_report(sessions(_parsed(spark, source_dir)))


def log_filing_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return filing_lag(_parsed(spark, source_dir))


def log_protocols(spark: SparkSession, source_dir: str) -> DataFrame:
    return protocols(_parsed(spark, source_dir))


def log_status_counts(spark: SparkSession, source_dir: str, by_count: bool = False) -> DataFrame:
    return counts_by(_parsed(spark, source_dir), "status", by_count)


def log_method_counts(spark: SparkSession, source_dir: str, by_count: bool = False) -> DataFrame:
    return counts_by(_parsed(spark, source_dir), "method", by_count)


def log_largest_response(spark: SparkSession, source_dir: str) -> DataFrame:
    return largest_response(_parsed(spark, source_dir))


def log_top_resource(spark: SparkSession, source_dir: str, k: int = 1) -> DataFrame:
    return top_resources(_parsed(spark, source_dir), k)


def log_busiest_days(spark: SparkSession, source_dir: str, with_year: bool = False) -> DataFrame:
    return busiest_days(_parsed(spark, source_dir), with_year)


def log_top_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_hosts(_parsed(spark, source_dir))


def log_busiest_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return busiest_hours(_parsed(spark, source_dir))


def log_404_per_day(spark: SparkSession, source_dir: str, with_year: bool = False) -> DataFrame:
    return not_found_per_day(_parsed(spark, source_dir), with_year)


# --- checking SQL (DuckDB dialect) -----------------------------------------------------------

PARSED_LOG_SQL = r"""
WITH m AS (
  SELECT file_name, value AS line,
         regexp_full_match(value, '(?s)([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\] "([^ ]+) ([^ ]+)(?: ([^ ]+))?" ([0-9]+) ([0-9]+|-)(?: .*)?') AS ok,
         regexp_extract(value, '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\] "([^ ]+) ([^ ]+)(?: ([^ ]+))?" ([0-9]+) ([0-9]+|-)(?: .*)?$',
                        ['host','identity','user_id','t','off','method','resource','protocol','status','size']) AS g
  FROM weblog_lines),
t AS (
  SELECT *, try_strptime(g.t, '%d/%b/%Y:%H:%M:%S') AS ts0,
         TRY_CAST(g.status AS INTEGER) AS status0,
         CASE WHEN g.size <> '-' THEN TRY_CAST(g.size AS INTEGER) END AS size0
  FROM m),
v AS (
  SELECT *, coalesce(ok AND ts0 IS NOT NULL AND status0 IS NOT NULL
                     AND (g.size = '-' OR size0 IS NOT NULL), false) AS is_valid FROM t)
SELECT file_name, line,
       CASE WHEN is_valid THEN g.host END AS host,
       CASE WHEN is_valid AND g.identity <> '-' THEN g.identity END AS identity,
       CASE WHEN is_valid AND g.user_id <> '-' THEN g.user_id END AS user_id,
       CASE WHEN is_valid THEN ts0 END AS ts,
       CASE WHEN is_valid THEN g.method END AS method,
       CASE WHEN is_valid THEN g.resource END AS resource,
       CASE WHEN is_valid AND g.protocol <> '' THEN g.protocol END AS protocol,
       CASE WHEN is_valid THEN status0 END AS status,
       CASE WHEN is_valid THEN size0 END AS size,
       is_valid
FROM v
"""

_VALID = f"(SELECT * FROM ({PARSED_LOG_SQL}) WHERE is_valid)"

PROTOCOLS_SQL = f"SELECT DISTINCT protocol FROM {_VALID}"
STATUS_COUNTS_SQL = f"SELECT status, count(*) AS count FROM {_VALID} GROUP BY status ORDER BY status"
METHOD_COUNTS_SQL = f"SELECT method, count(*) AS count FROM {_VALID} GROUP BY method ORDER BY method"
LARGEST_RESPONSE_SQL = (
    f"SELECT resource, size FROM {_VALID} WHERE size IS NOT NULL "
    "ORDER BY size DESC, resource LIMIT 1"
)
TOP_RESOURCE_SQL = (
    f"SELECT resource, count(*) AS count FROM {_VALID} GROUP BY resource "
    "ORDER BY count DESC, resource LIMIT 1"
)
BUSIEST_DAYS_SQL = (
    f"SELECT day(ts) AS day, month(ts) AS month, count(*) AS count FROM {_VALID} "
    "GROUP BY 1, 2 ORDER BY count DESC, month, day"
)
TOP_HOSTS_SQL = f"SELECT host, count(*) AS count FROM {_VALID} GROUP BY host ORDER BY count DESC, host"
BUSIEST_HOURS_SQL = (
    f"SELECT hour(ts) AS hour, count(*) AS count FROM {_VALID} GROUP BY 1 ORDER BY count DESC, hour"
)
NOT_FOUND_PER_DAY_SQL = (
    f"SELECT day(ts) AS day, month(ts) AS month, count(*) AS count FROM {_VALID} "
    "WHERE status = 404 GROUP BY 1, 2 ORDER BY count DESC, month, day"
)
REPORT_SQL = f"""
SELECT 'status' AS report, CAST(status AS VARCHAR) AS key, count(*) AS count FROM {_VALID} GROUP BY 2
UNION ALL SELECT 'method', method, count(*) FROM {_VALID} GROUP BY 2
UNION ALL SELECT 'host', host, count(*) FROM {_VALID} GROUP BY 2
UNION ALL SELECT 'resource', resource, count(*) FROM {_VALID} GROUP BY 2
UNION ALL SELECT 'hour', CAST(hour(ts) AS VARCHAR), count(*) FROM {_VALID} GROUP BY 2
UNION ALL SELECT 'day', strftime(ts, '%d/%m'), count(*) FROM {_VALID} GROUP BY 2
UNION ALL SELECT '404_day', strftime(ts, '%d/%m'), count(*) FROM {_VALID} WHERE status = 404 GROUP BY 2
"""
PARSE_QUALITY_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE NOT is_valid) AS n_invalid,
       count(*) FILTER (WHERE line = '') AS n_blank
FROM ({PARSED_LOG_SQL}) GROUP BY file_name
"""
SESSIONS_SQL = f"""
WITH r AS (SELECT host, ts FROM {_VALID}),
g AS (SELECT host, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS is_start
      FROM r),
s AS (SELECT host, ts, sum(is_start) OVER (PARTITION BY host ORDER BY ts
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
      FROM g)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests
FROM s GROUP BY host, k
"""
FILING_LAG_SQL = f"""
SELECT regexp_extract(file_name, '([^/]+)/[^/]*$', 1) AS server,
       CAST(CASE WHEN regexp_extract(file_name, 'access-([0-9]{{8}})\\.log$', 1) <> ''
            THEN date_diff('day', CAST(ts AS DATE),
                           strptime(regexp_extract(file_name, 'access-([0-9]{{8}})\\.log$', 1), '%Y%m%d')::DATE)
            END AS INTEGER) AS lag_days,
       count(*) AS count
FROM {_VALID} GROUP BY 1, 2
"""
VISIT_REPORT_SQL = f"""
SELECT CAST(session_start AS DATE) AS day, count(*) AS n_visits,
       median(epoch(session_end) - epoch(session_start)) AS median_seconds,
       CAST(max(epoch(session_end) - epoch(session_start)) AS DOUBLE) AS longest_seconds
FROM ({SESSIONS_SQL}) GROUP BY 1
"""
