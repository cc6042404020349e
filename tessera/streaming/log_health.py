"""Server health from the access log as a stream: requests and errors per server and hour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import second_part
from tessera.operators.partitioning import spread
from tessera.plans.access_logs import PARSED_LOG_SQL, parse_access_log, valid_requests
from tessera.streaming.partial_counts import count_table_stream


def server_health(lines: DataFrame, window: str = "1 hour") -> DataFrame:
    """Valid requests, client errors and server errors per server and window of request time."""
    requests = valid_requests(parse_access_log(spread(lines)))
    per = [second_part("file_name").alias("server"), F.window("ts", window)["start"].alias("window_start")]
    return requests.groupBy(*per).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )


# --- jobs over a folder of source tables -----------------------------------------------------


def log_health_stream(spark: SparkSession, source_dir: str, window: str = "1 hour", files_per_batch: int = 1000) -> DataFrame:
    return count_table_stream(
        spark, source_dir, "weblog_lines", f"log_health_{window.replace(' ', '_')}", partial(server_health, window=window),
        ["server", "window_start"], files_per_batch,
    )


# --- checking SQL (DuckDB dialect) -----------------------------------------------------------

HEALTH_SQL = f"""
SELECT string_split(file_name, '/')[2] AS server, date_trunc('hour', ts) AS window_start, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
FROM ({PARSED_LOG_SQL}) WHERE is_valid GROUP BY 1, 2
"""
