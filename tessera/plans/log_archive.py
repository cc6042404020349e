"""Stored forms of the access log that grow with each delivery: an archive by request date, and
daily host summaries that answer how many hosts came in any period.

Input: ``weblog_lines(file_name, value)``.  The day in a file's name tells when its lines were filed;
some lines are filed days after their request.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import parse_date
from tessera.operators.partitioning import spread
from tessera.plans.access_logs import FILE_DAY_PATTERN, PARSED_LOG_SQL, parse_access_log, valid_requests
from tessera.session import fresh_path, source_key
from tessera.sources import catalog
from tessera.sources.readers import read_source
from tessera.sources.writers import stored, write_parquet, write_partitioned

DATABASE = "access_archive"
PARTITIONS = ("log_date", "load_month")


def file_day() -> Column:
    """The day named in ``file_name``; NULL if it names no real day."""
    return parse_date(F.regexp_extract("file_name", FILE_DAY_PATTERN, 1), "yyyyMMdd")


# --- archive by request date -----------------------------------------------------------------


def create_archive(spark: SparkSession, table: str, requests: DataFrame) -> str:
    """A new empty archive for rows like ``requests``, in folders by ``log_date``, then ``load_month``."""
    catalog.ensure_database(spark, table.split(".")[0], fresh_path(spark, DATABASE))
    catalog.drop_table(spark, table)
    columns = ", ".join(f"{c} {t}" for c, t in requests.dtypes if c not in PARTITIONS)
    return catalog.create_table(spark, table, f"{columns}, log_date date, load_month string", partition_by=PARTITIONS)


def load_month(table: str, requests: DataFrame, month: str) -> None:
    """Bring one month's delivery into the archive, in place of what that month brought before.

    What a month brings for a date has a folder of its own within the date's.  Late lines thus reach
    dates that are stored already without touching their other lines, and a repeated load changes nothing.
    """
    spark = requests.sparkSession
    rows = requests.withColumns({"log_date": F.to_date("ts"), "load_month": F.lit(month)})
    rows = rows.select(spark.table(table).columns)
    brought = {str(r[0]) for r in rows.select("log_date").distinct().collect()}  # a month's delivery spans few dates
    before = [r.partition for r in spark.sql(f"SHOW PARTITIONS {table} PARTITION (load_month = '{month}')").collect()]
    catalog.insert_dynamic_partitions(rows, table, PARTITIONS)
    for name in before:
        day = name.split("/")[0].removeprefix("log_date=")
        if day not in brought:  # a corrected delivery may no longer have lines for a date
            spec = f"log_date = DATE '{day}', load_month = '{month}'"
            nothing = rows.drop(*PARTITIONS).limit(0)
            catalog.query_through_view(nothing, f"INSERT OVERWRITE {table} PARTITION ({spec}) SELECT * FROM {{view}}")


def archived_days(archive: DataFrame) -> DataFrame:
    """Per date: lines, lines filed on a later day, and how many months' deliveries brought some."""
    loads = archive.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(file_day() > F.col("log_date")).alias("late")
    )
    return loads.groupBy("log_date").agg(
        F.sum("n").alias("requests"), F.sum("late").alias("late_requests"), F.count(F.lit(1)).alias("rounds")
    )


def archive_log(lines: DataFrame, folder: str, table: str) -> DataFrame:
    """Build the archive ``table`` from all ``lines``, month by month of their file day.

    The lines are parsed once and laid out by month in ``folder``, so each load reads its own month
    only.  The first month is loaded once more at the end, as after a retried delivery.  Files whose
    name holds no real day are listed in ``folder/set_aside``.
    """
    spark = lines.sparkSession
    undated = lines.where(file_day().isNull()).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    write_parquet(undated, f"{folder}/set_aside")
    requests = valid_requests(parse_access_log(spread(lines)))
    create_archive(spark, table, requests)
    dated = requests.withColumn("month", F.date_format(file_day(), "yyyy-MM")).where(F.col("month").isNotNull())
    write_partitioned(dated, f"{folder}/months", ["month"])
    by_month = spark.read.schema(dated.schema).parquet(f"{folder}/months")
    months = sorted(r.month for r in by_month.select("month").distinct().collect())
    for month in months + months[:1]:
        load_month(table, by_month.where(F.col("month") == month).drop("month"), month)
    return spark.table(table)


# --- daily host summaries --------------------------------------------------------------------

# A sketch of 2^14 registers estimates within 0.8% (one standard error) and takes at most 16 KB.
SKETCH_BITS = 14


def host_summaries(requests: DataFrame, *keys: str) -> DataFrame:
    """One mergeable sketch of the distinct hosts per request date (and any further ``keys``)."""
    return requests.groupBy(F.to_date("ts").alias("log_date"), *keys).agg(F.hll_sketch_agg("host", SKETCH_BITS).alias("hosts"))


def add_summaries(table: str, more: DataFrame) -> str:
    """Merge further daily summaries into ``table``; lines counted before change nothing."""
    def merged(old: DataFrame) -> DataFrame:
        return old.unionByName(more).groupBy("log_date").agg(F.hll_union_agg("hosts").alias("hosts"))

    spark = more.sparkSession
    return catalog.overwrite_from_self(spark, table, merged, fresh_path(spark, "log", "summaries"))


def hosts_between(summaries: DataFrame, first: date, last: date) -> int:
    """About how many distinct hosts came from ``first`` to ``last``, both included."""
    period = summaries.where(F.col("log_date").between(first, last))
    return period.agg(F.hll_sketch_estimate(F.hll_union_agg("hosts"))).first()[0] or 0


def audience_reach(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct hosts on each date and in the longer periods that end with it."""
    longest = max(periods)
    ends = summaries.select(
        F.col("log_date").alias("day"), "hosts", F.posexplode(F.expr(f"sequence(log_date, date_add(log_date, {longest - 1}))")).alias("age", "log_date")
    )
    reach = ends.groupBy("log_date").agg(
        F.bool_or(F.col("age") == 0).alias("seen"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("hosts")))).alias(f"hosts_{n}_day{'s' * (n > 1)}")
            for n in periods
        ],
    )
    return reach.where("seen").drop("seen")


def summarise_hosts(lines: DataFrame, table: str) -> DataFrame:
    """Store a summary per date in ``table``: lines filed in time first, then late ones merged in."""
    spark = lines.sparkSession
    late = F.coalesce(file_day() > F.to_date("ts"), F.lit(False))
    requests = valid_requests(parse_access_log(spread(lines))).withColumn("late", late)
    parts = stored(host_summaries(requests, "late"), fresh_path(spark, "log", "summaries"))
    catalog.ensure_database(spark, table.split(".")[0], fresh_path(spark, DATABASE))
    catalog.drop_table(spark, table)
    catalog.create_table_as(parts.where(~F.col("late")).drop("late"), table, location=fresh_path(spark, "log", "summaries"))
    add_summaries(table, parts.where("late").drop("late"))
    return spark.table(table)


# --- jobs over a folder of source tables -----------------------------------------------------


def log_daily_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_source(spark, source_dir, "weblog_lines")
    return archived_days(archive_log(lines, fresh_path(spark, "log", "archive"), f"{DATABASE}.days_{source_key(source_dir)}"))


def log_audience_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_source(spark, source_dir, "weblog_lines")
    return audience_reach(summarise_hosts(lines, f"{DATABASE}.hosts_{source_key(source_dir)}"))


# --- checking SQL (DuckDB dialect) -----------------------------------------------------------

_DATED = f"""
SELECT CAST(ts AS DATE) AS log_date, host,
       CAST(try_strptime(regexp_extract(file_name, 'access-([0-9]{{8}})\\.log$', 1), '%Y%m%d') AS DATE) AS filed
FROM ({PARSED_LOG_SQL}) WHERE is_valid
"""
ARCHIVED_DAYS_SQL = f"""
SELECT log_date, count(*) AS requests, count(*) FILTER (filed > log_date) AS late_requests,
       count(DISTINCT date_trunc('month', filed)) AS rounds
FROM ({_DATED}) WHERE filed IS NOT NULL GROUP BY log_date
"""
# Exact counts, which the estimates of audience_reach come close to.
AUDIENCE_REACH_SQL = f"""
WITH seen AS (SELECT DISTINCT log_date, host FROM ({_DATED})), days AS (SELECT DISTINCT log_date FROM seen)
SELECT d.log_date, count(DISTINCT host) FILTER (s.log_date = d.log_date),
       count(DISTINCT host) FILTER (s.log_date > d.log_date - 7), count(DISTINCT host)
FROM days d JOIN seen s ON s.log_date BETWEEN d.log_date - 29 AND d.log_date GROUP BY d.log_date
"""
