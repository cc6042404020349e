"""Readers: files and tables into DataFrames.

All readers are thin, declarative wrappers over ``spark.read`` so that Catalyst keeps
predicate pushdown and column pruning.  Readers that take a schema never infer one; inference
costs an extra pass over the data and is only offered where it is the point
(:func:`read_csv_inferred`).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` inputs."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder or pattern: ``path, modificationTime, length``.  Contents stay unread."""
    return spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")


def files_version(spark: SparkSession, path: str) -> str:
    """A text that changes when a file of ``path`` is added, replaced or removed."""
    marks = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    files, total = list_files(spark, path).agg(F.count(F.lit(1)), F.sum(marks)).first()
    return f"{files}:{total}"


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Parquet files; a folder, a glob or a list of paths."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_text(spark: SparkSession, path: str, with_file_name: bool = False) -> DataFrame:
    """One row per line (blank lines kept) as ``value``; globs such as ``dir/*`` are allowed.

    With ``with_file_name`` the source file's path is added as ``file_name``, taken from the
    scan's hidden ``_metadata`` column so it costs no extra pass.
    """
    df = spark.read.text(path)
    if with_file_name:
        df = df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return df


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV with header names and types inferred from the values (an extra scan)."""
    return spark.read.csv(path, header=header, inferSchema=True)


def read_csv_schema(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """CSV read with a declared schema (a ``StructType`` or a DDL string)."""
    return spark.read.csv(path, schema=schema, header=header, **options)


# Reader options matching ``writers.CSV_EXACT_WRITE``: no text is read as NULL except an
# unquoted empty field, so a quoted empty string stays an empty string.
CSV_EXACT_READ = {"nullValue": "\u0000"}


def read_csv_exact(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read CSV written by ``writers.write_csv`` back to the same values (NULL vs empty kept)."""
    return spark.read.csv(path, schema=schema, header=header, **CSV_EXACT_READ)


def read_csv_untyped(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Header-less CSV as string columns ``_c0, _c1, ...``; ``null_value`` text reads as NULL."""
    return spark.read.csv(path, header=False, nullValue=null_value)


def read_csv_dialect(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ";",
    header: bool = True,
    quote: str = '"',
    empty_value: str | None = None,
) -> DataFrame:
    """Delimited files with a separator, quoting and header of their own.

    ``empty_value`` sets what a quoted empty field (``""``) reads as; unquoted empty fields
    stay NULL.  Padding inside quotes is kept, so trim names after reading.
    """
    options = {"sep": sep, "quote": quote, "header": header}
    if empty_value is not None:
        options["emptyValue"] = empty_value
    return spark.read.csv(path, schema=schema, **options)


def read_csv_permissive(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    corrupt_column: str = "corrupt_record",
    **options: str,
) -> DataFrame:
    """CSV that keeps malformed records: their fields are NULL and the raw line is kept.

    ``schema`` must contain a string column named ``corrupt_column``.
    """
    return spark.read.csv(
        path,
        schema=schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=corrupt_column,
        **options,
    )


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """JSON lines; inferred when ``schema`` is None, declared otherwise."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC, split into ``num_partitions`` range queries.

    The partition column must be numeric, date or timestamp; the bounds only decide the
    stride, so rows outside them still arrive (in the first and last partitions).  Driver
    class, user and password go in ``properties``.
    """
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )


class FormatUnavailable(RuntimeError):
    """Raised when a data-source format has no connector on the classpath."""


def format_available(spark: SparkSession, fmt: str) -> bool:
    """True when ``fmt`` resolves to a data source in this session."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            fmt, spark._jsparkSession.sessionState().conf()
        )
    except Exception:
        return False
    return True


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro files; fails with :class:`FormatUnavailable` when the connector is missing."""
    if not format_available(spark, "avro"):
        raise FormatUnavailable(
            "the 'avro' data source is not on the classpath; add the spark-avro package"
        )
    return spark.read.format("avro").load(path)


def split_literal(column: Column | str, separator: str, limit: int = -1) -> Column:
    """Split a string column at every occurrence of a literal separator, keeping empty pieces."""
    return F.split(column, re.escape(separator), limit)


def read_delimited(
    lines: DataFrame, separator: str, names: Sequence[str], column: str = "value"
) -> DataFrame:
    """Split text lines at a literal separator into string columns named ``names``.

    Fields missing from a short line are NULL; fields beyond ``names`` are ignored.  This is
    the run-time-schema path for text such as ``a::b::c``.
    """
    parts = split_literal(column, separator)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def read_regex(
    lines: DataFrame, pattern: str, names: Sequence[str], column: str = "value"
) -> DataFrame:
    """One string column per capture group of ``pattern``; lines that do not match give NULLs.

    Rather than one extraction per group, each matching line is rewritten once into its
    groups joined by a control character (which must not occur inside a group) and split.
    """
    sep = "\u0001"
    line = F.col(column)
    joined = F.regexp_replace(line, pattern, sep.join(f"${i + 1}" for i in range(len(names))))
    stage = lines.select(line.rlike(pattern).alias("__m"), joined.alias("__j"))
    parts = F.split(F.col("__j"), sep, -1)
    return stage.select(*[F.when(F.col("__m"), F.get(parts, i)).alias(n) for i, n in enumerate(names)])


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small lookup table from literal rows and a DDL schema."""
    return spark.createDataFrame(list(rows), schema)


def parse_csv_column(
    lines: DataFrame,
    schema: StructType | str,
    column: str = "value",
    corrupt_column: str | None = None,
    keep: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Parse a column of CSV text with Spark's CSV parser (``from_csv``), one row per line.

    Quotes are honoured.  When ``corrupt_column`` is given, the schema must end with that
    string field and lines whose field count or types do not fit keep their raw text there.
    ``keep`` columns of ``lines`` are passed through in front of the parsed ones.

    The parsed struct is expanded by a one-row ``inline`` generator.  Selecting its fields
    directly would let the optimizer split the parse into one ``from_csv`` per field.
    """
    opts = dict(options)
    if corrupt_column:
        opts.update(mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt_column)
    if isinstance(schema, StructType):
        schema = schema.simpleString()[len("struct<"):-1].replace(":", " ")
    parsed = F.from_csv(F.col(column), schema, opts)
    return lines.select(*keep, F.inline(F.array(parsed)))
