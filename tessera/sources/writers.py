"""Writers: DataFrames into files and catalog tables.

Every writer returns the path or table name it wrote so that a job can read its own output
back, which both checks the round trip and cuts the lineage of long jobs: a later stage that
reads the written files does not recompute (or re-fetch) anything upstream if an executor is
lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.readers import FormatUnavailable, format_available


# Writer options that keep text exact: empty strings are written quoted (``""``) so they
# read back apart from NULL (written unquoted-empty), and edge spaces are not trimmed.
# Timestamps are written with microseconds (the text formats default to milliseconds).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_EXACT_WRITE = {
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_text(df: DataFrame, path: str, column: str | None = None) -> str:
    """One line per row of a single string column.  Fails if ``path`` already exists."""
    if column is not None:
        df = df.select(F.col(column).cast("string"))
    df.write.mode("errorifexists").text(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> str:
    """CSV files, replacing earlier output by default.

    Empty strings are written quoted (``""``) and NULLs unquoted-empty, so the two read back
    apart (see ``readers.read_csv_exact``); edge spaces are kept; text holding separators or
    quotes is quoted and escaped.
    """
    df.write.mode(mode).option("header", header).options(**CSV_EXACT_WRITE).csv(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON lines, replacing earlier output by default.  NULL fields are left out of a line;
    timestamps keep microseconds."""
    df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Parquet files, replacing earlier output by default."""
    df.write.mode(mode).parquet(path)
    return path


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back.

    What follows starts from files, so long jobs keep a short lineage and a lost executor costs only
    the tasks it was running.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    fmt: str = "parquet",
    mode: str = "overwrite",
    header: bool = True,
) -> str:
    """Write a folder tree with one level per key (``key=value``), replacing earlier output.

    Rows are first rebalanced by the keys (the ``rebalance`` hint), so each task writes the
    files of a few partition folders instead of every task writing a small file into every
    folder; adaptive execution splits the partition of a key that holds a large share of the
    rows over several tasks (several files in its folder) and merges tiny ones.
    """
    writer = df.hint("rebalance", *keys).write.mode(mode).partitionBy(*keys).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", header).options(**CSV_EXACT_WRITE)
    writer.save(path)
    return path


def write_table(df: DataFrame, table: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Save as a catalog table, replacing an existing one by default."""
    df.write.mode(mode).format(fmt).saveAsTable(table)
    return table


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> str:
    """Save as a catalog table whose files are split by ``key`` into ``buckets``, replacing an earlier one.

    Tables with the same number of buckets join on their keys without moving a row.  A key with a
    large share of the rows is written by several tasks, as several files of its bucket.
    """
    writer = df.hint("rebalance", key).write.mode("overwrite").format("parquet")
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return table


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Avro files; fails with :class:`FormatUnavailable` rather than writing another format."""
    if not format_available(df.sparkSession, "avro"):
        raise FormatUnavailable(
            "the 'avro' data source is not on the classpath; add the spark-avro package"
        )
    df.write.mode(mode).format("avro").save(path)
    return path
