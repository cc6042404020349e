"""Word counts over a stream of text lines with Structured Streaming.

Two counts:

* per micro-batch (:func:`start_batch_word_counts`), with no state carried between batches;
* per tumbling event-time window.  A stream that never ends and must emit windows as they close runs
  :func:`start_window_word_counts`, whose watermark bounds the state kept for open windows and drops
  lines behind it.  The job :func:`run_window_word_counts` must count every line, however late: it
  counts windows within each batch and adds the batches up.

The jobs read a folder of files as a stream, process what is there and stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.partial_counts import (
    BATCH_INTERVAL,
    count_table_stream,
    overwrite_per_batch,
    start_partial_counts,
    total_counts,
)

# Separators for stream tokens: anything that is not an ASCII letter, digit or underscore.
NON_WORD = r"[^A-Za-z0-9_]"

WINDOW_LENGTH = "5 seconds"
WATERMARK_DELAY = "10 minutes"


def stream_tokens(value: Column, separator: str = NON_WORD) -> Column:
    """Tokens of a line split at every separator character, empty tokens dropped, case kept."""
    return F.filter(F.split(value, separator, -1), lambda t: t != "")


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines arriving on a TCP socket as a stream of ``value`` rows.

    The socket source keeps no offsets, so it cannot replay after a failure; use it for
    demonstrations and a file or message-queue source in production.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """Counts of each word within one (batch) DataFrame of lines."""
    words = lines.select(F.explode(stream_tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_batch_word_counts(
    lines: DataFrame, output: str, checkpoint: str, interval: str = BATCH_INTERVAL
) -> StreamingQuery:
    """Start the per-batch count: each batch's counts go to ``output/batch_id=N``."""
    return start_partial_counts(lines.select("value"), batch_word_counts, output, checkpoint, interval)


def total_of_batches(spark: SparkSession, output: str) -> DataFrame:
    """Per word, the sum of its counts over every emitted batch."""
    return total_counts(spark, output, ["word"])


def window_word_counts(
    lines: DataFrame,
    time_column: str = "received_at",
    window: str = WINDOW_LENGTH,
    watermark: str = WATERMARK_DELAY,
) -> DataFrame:
    """Counts per (tumbling event-time window, word); on a stream, the watermark bounds the state."""
    timed = lines.select(F.col(time_column).cast("timestamp").alias("event_time"), "value")
    words = timed.withWatermark("event_time", watermark).select(
        "event_time", F.explode(stream_tokens(F.col("value"))).alias("word")
    )
    return words.groupBy(F.window("event_time", window).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )


def start_window_word_counts(
    counts: DataFrame, output: str, checkpoint: str, interval: str = BATCH_INTERVAL
) -> StreamingQuery:
    """Run windowed counts in update mode; each batch writes its changed windows by batch id."""
    write = overwrite_per_batch(output)
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def latest_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final count per (window, word): the value written by the latest batch touching it."""
    updates = spark.read.parquet(output)
    latest = F.max_by(F.col("count"), F.col("batch_id")).cast("bigint")
    return updates.groupBy("window_start", "window_end", "word").agg(latest.alias("count"))


def run_batch_word_counts(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream ``text_lines`` through the per-batch count until caught up; return the totals."""
    return count_table_stream(
        spark, source_dir, "text_lines", "batch_word_count", batch_word_counts, ["word"], files_per_batch
    )


def run_window_word_counts(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream ``text_lines`` through the windowed count until caught up; return final counts.

    Windows are counted batch by batch and added up, so lines count however late they arrive.
    """
    return count_table_stream(
        spark, source_dir, "text_lines", "window_word_count", window_word_counts,
        ["window_start", "window_end", "word"], files_per_batch,
    )


# --- jobs over a folder of source tables -----------------------------------------------------


def text_word_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_batch_word_counts(spark, source_dir)


def text_window_word_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_window_word_counts(spark, source_dir)


# --- checking SQL (DuckDB dialect) -----------------------------------------------------------

_STREAM_TOKENS = (
    "SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]')) AS word, received_at FROM text_lines"
)
WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_STREAM_TOKENS}) WHERE word <> '' GROUP BY word"
WINDOW_WORD_COUNT_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS window_end,
       word, count(*) AS count
FROM ({_STREAM_TOKENS}) WHERE word <> '' GROUP BY 1, 2, 3
"""
