"""Yearly flight summaries, delivered as CSV and as JSON files, in one catalog table.

Input: ``flight_summaries(file_name, value)``, the lines of files named
``.../YYYY-summary.csv`` and ``.../YYYY-summary.json``.  The lines are laid out as files again, each
format is read in one go, and a row tells which formats delivered it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import second_part
from tessera.operators.partitioning import persisted
from tessera.operators.sets import count_differences, union_distinct
from tessera.session import fresh_path
from tessera.sources import catalog
from tessera.sources.readers import read_source
from tessera.sources.writers import write_parquet, write_partitioned, write_table

DATABASE = "flights"
COLUMNS = ("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count")
FILE_YEAR = r"([0-9]{4})-summary\.(?:csv|json)$"
BAD_LINE = "bad_line"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_LINE, "lineSep": "\n"}


def lay_out_files(lines: DataFrame, folder: str) -> str:
    """Write every file's lines as text into a folder of its own, ``folder/file_name=...``."""
    return write_partitioned(lines.select("file_name", "value"), folder, ["file_name"], fmt="text")


def _judged(rows: DataFrame, count_fits: str) -> DataFrame:
    """Typed rows with ``good``; a row's ``line`` is as written, or made from its fields if it parsed."""
    dest, origin, count = COLUMNS
    typed = F.when(F.expr(count_fits), F.col(count).try_cast("bigint"))
    good = F.col(BAD_LINE).isNull() & (F.col(dest) != "") & (F.col(origin) != "") & typed.isNotNull()
    return rows.select(
        "file_name",
        F.regexp_extract("file_name", FILE_YEAR, 1).try_cast("int").alias("year"),
        dest, origin, typed.alias(count),
        F.coalesce(good, F.lit(False)).alias("good"),
        F.coalesce(BAD_LINE, F.to_json(F.struct(*COLUMNS))).alias("line"),
    )


def read_csv_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files under ``folder``, without their header lines."""
    schema = ", ".join(f"`{c}` string" for c in (*COLUMNS, BAD_LINE, "file_name"))
    files = spark.read.schema(schema).options(**_OPTIONS, escape='"').csv(folder)
    rows = files.where(F.col("file_name").endswith(".csv"))
    header = F.lit(True)
    for c in COLUMNS:
        header = header & F.col(c).eqNullSafe(F.lit(c))
    return _judged(rows.where(~header), "`count` RLIKE '^[0-9]+$'")


def read_json_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All JSON files under ``folder``, one object per line, read with a declared schema."""
    dest, origin, count = COLUMNS
    schema = f"{dest} string, {origin} string, `{count}` bigint, {BAD_LINE} string, file_name string"
    files = spark.read.schema(schema).options(**_OPTIONS).json(folder)
    return _judged(files.where(F.col("file_name").endswith(".json")), "`count` >= 0")


def merge_formats(csv: DataFrame, json: DataFrame) -> DataFrame:
    """One row per distinct year, countries and count, and whether each format holds it."""
    marked = csv.withColumn("in_csv", F.lit(True)).unionByName(json.withColumn("in_csv", F.lit(False)))
    return marked.where("good").groupBy("year", *COLUMNS).agg(
        F.bool_or("in_csv").alias("in_csv"), F.bool_or(~F.col("in_csv")).alias("in_json")
    )


def ingest_flights(lines: DataFrame, folder: str, table: str = f"{DATABASE}.summaries") -> DataFrame:
    """Load the summaries into ``table``, replacing it, and bad lines into ``folder/quarantine``.

    A bad line lacks a country or a count in digits, or cannot be parsed; it is kept once per file.
    A delivery may lack all files of one format, or be empty.
    """
    spark = lines.sparkSession
    files = lay_out_files(lines, f"{folder}/files")
    with persisted(read_csv_summaries(spark, files)) as csv, persisted(read_json_summaries(spark, files)) as json:
        bad = [rows.where(~F.col("good")).select("file_name", "line") for rows in (csv, json)]
        write_parquet(union_distinct(*bad), f"{folder}/quarantine")
        catalog.ensure_database(spark, table.split(".")[0], fresh_path(spark, "flights", "database"))
        write_table(merge_formats(csv, json), table)
    return spark.table(table)


def delivery_differences(csv: DataFrame, json: DataFrame) -> DataFrame:
    """Per desk and year, the good rows that its CSV and its JSON delivery hold unequally often."""
    sides = [rows.where("good").withColumn("desk", second_part("file_name")) for rows in (csv, json)]
    return count_differences(*sides, ["desk", "year", *COLUMNS], "n_csv", "n_json")


def flights_delivery_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    files = lay_out_files(read_source(spark, source_dir, "flight_summaries"), fresh_path(spark, "flights", "deliveries"))
    return delivery_differences(read_csv_summaries(spark, files), read_json_summaries(spark, files))


def flights_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_flights(read_source(spark, source_dir, "flight_summaries"), fresh_path(spark, "flights", "ingest"))
