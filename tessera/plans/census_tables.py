"""The census database: managed, text, Parquet, partitioned and external tables, and views.

These jobs store the cleaned census in the session catalog the way a warehouse team would:
a raw table loaded from the extract, a trimmed copy and a Parquet copy made with
``CREATE TABLE AS SELECT``, a rewrite that switches the table to a new folder, a table
partitioned by district and neighbourhood filled with dynamic partitions, an external table
over a folder that grows, and temporary views over exported files.

Databases are created at a location under the session's shared folder, so managed table
files never land in a process working directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import blank_to_zero
from tessera.plans.census import (
    CENSUS_COLUMNS,
    CENSUS_HEADER,
    CENSUS_SCHEMA,
    COUNT_COLUMNS,
    SELECTED_DISTRICTS,
    type_census_fields,
    clean_census,
    selected_stats,
    split_census,
)
from tessera.session import fresh_path, job_path, output_path
from tessera.sources import catalog
from tessera.sources.readers import CSV_EXACT_READ, files_version, read_csv_exact, read_parquet, read_source
from tessera.sources.writers import stored, write_csv, write_json, write_parquet, write_partitioned

DATABASE = "census"

PARTITION_KEYS = ("desc_distrito", "desc_barrio")
DATA_COLUMNS = tuple(c for c in CENSUS_COLUMNS if c not in PARTITION_KEYS)
PARTITIONED_SCHEMA = ", ".join(
    [f"{c} int" for c in DATA_COLUMNS] + [f"{c} string" for c in PARTITION_KEYS]
)


def _database_location(spark: SparkSession, database: str) -> str:
    """Where this session keeps the database's managed tables.

    Keyed by the application id: a catalog without a persistent metastore forgets its tables
    when the session ends while their folders stay, and a new session must not collide
    with them.
    """
    return job_path(spark, "census", "databases", spark.sparkContext.applicationId, database)


def text_table_rows(raw_lines: DataFrame) -> DataFrame:
    """Accepted census lines with integer codes, trimmed names and the four counts as text.

    A line is accepted exactly when :func:`tessera.plans.census.clean_census` accepts it; a
    blank count (empty or ``""``) is the empty string here.
    """
    split = split_census(raw_lines).withColumns(
        {f"__text_{c}": F.coalesce(F.col(c), F.lit("")) for c in COUNT_COLUMNS}
    )
    typed = type_census_fields(split, keep=[f"__text_{c}" for c in COUNT_COLUMNS])
    return typed.where(F.col("__ok")).select(
        *[
            F.col(f"__text_{c}").alias(c) if c in COUNT_COLUMNS else F.col(c)
            for c in CENSUS_COLUMNS
        ]
    )


def zero_blank_counts(text_rows: DataFrame) -> DataFrame:
    """The same rows with every empty count text replaced by '0'."""
    return text_rows.withColumns({c: blank_to_zero(c) for c in COUNT_COLUMNS})


def build_census_tables(spark: SparkSession, lines: DataFrame, database: str = DATABASE) -> DataFrame:
    """Recreate the database, load the raw lines, then make the trimmed and Parquet copies.

    The raw table is managed and the extract is appended into it (the source stays where it
    is).  Returns the final Parquet table; rerunning replaces everything instead of doubling.
    """
    catalog.recreate_database(spark, database, fresh_path(spark, "census", "databases"))
    raw = f"{database}.census_raw"
    catalog.create_table(spark, raw, "value string")
    catalog.append_into(lines.where(F.col("value") != CENSUS_HEADER).select("value"), raw)
    trimmed = f"{database}.census_trimmed"
    catalog.create_table_as(text_table_rows(spark.table(raw)), trimmed)
    parquet = f"{database}.census_parquet"
    typed = spark.table(trimmed).select(
        *[
            blank_to_zero(c).cast("int").alias(c) if c in COUNT_COLUMNS else F.col(c)
            for c in CENSUS_COLUMNS
        ]
    )
    catalog.create_table_as(typed, parquet)
    return spark.table(parquet)


def rewrite_zero_blanks(spark: SparkSession, lines: DataFrame, database: str = DATABASE) -> DataFrame:
    """(Re)build the trimmed text table, then rewrite it in place with blank counts as '0'."""
    catalog.ensure_database(spark, database, _database_location(spark, database))
    table = f"{database}.census_text"
    catalog.drop_table(spark, table)
    catalog.create_table_as(text_table_rows(lines), table, location=fresh_path(spark, "census", "text"))
    catalog.overwrite_from_self(spark, table, zero_blank_counts, fresh_path(spark, "census", "text"))
    return spark.table(table)


SOURCE_PROPERTY = "tessera.source"


def partitioned_table(
    spark: SparkSession,
    clean: DataFrame,
    database: str = DATABASE,
    table: str = "census_partitioned",
    source: str | None = None,
) -> str:
    """Store clean rows in a Parquet table partitioned by district, then neighbourhood.

    Created if missing and filled by dynamic partition overwrite: only the partitions present
    in ``clean`` are replaced.  With ``source``, a text that names the input and its state, the rows
    are a full load: an earlier table is dropped, so no partition that the input lacks stays, and
    the table carries the text once it is complete.  Returns the qualified table name.
    """
    catalog.ensure_database(spark, database, _database_location(spark, database))
    name = f"{database}.{table}"
    if source is not None:
        catalog.drop_table(spark, name)
    if not spark.catalog.tableExists(name):
        catalog.create_table(spark, name, PARTITIONED_SCHEMA, partition_by=PARTITION_KEYS)
    catalog.set_table_property(spark, name, SOURCE_PROPERTY, "")
    rows = clean.select(*DATA_COLUMNS, *PARTITION_KEYS)
    catalog.insert_dynamic_partitions(rows, name, PARTITION_KEYS)
    if source is not None:
        catalog.set_table_property(spark, name, SOURCE_PROPERTY, source)
    return name


def export_partitioned(clean: DataFrame, folder: str) -> DataFrame:
    """Write Parquet and CSV trees laid out by district then neighbourhood; read Parquet back.

    The CSV tree is written from the Parquet tree, so the lines are parsed once.
    """
    rows = clean.select(*DATA_COLUMNS, *PARTITION_KEYS)
    write_partitioned(rows, f"{folder}/parquet", PARTITION_KEYS, fmt="parquet")
    written = clean.sparkSession.read.schema(PARTITIONED_SCHEMA).parquet(f"{folder}/parquet")
    write_partitioned(written, f"{folder}/csv", PARTITION_KEYS, fmt="csv")
    return written


def read_partitioned_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV tree of :func:`export_partitioned` with the same schema."""
    return read_csv_exact(spark, f"{folder}/csv", PARTITIONED_SCHEMA)


def external_table_over_growing_folder(
    spark: SparkSession,
    first: DataFrame,
    later: DataFrame,
    folder: str,
    table: str,
) -> tuple[int, DataFrame]:
    """Define an external CSV table over ``folder`` holding ``first``; add ``later`` as a new
    file and refresh.  Returns the row count before the refresh and the table's rows after it, kept
    elsewhere; the table definition is dropped at the end and the files stay."""
    write_csv(first, folder)
    catalog.drop_table(spark, table)
    catalog.create_table(
        spark, table, CENSUS_SCHEMA, fmt="csv", location=folder, options=CSV_EXACT_READ
    )
    before = spark.table(table).count()
    write_csv(later, folder, mode="append")
    catalog.refresh_table(spark, table)
    after = stored(spark.table(table), fresh_path(spark, "census", "refreshed"))
    catalog.drop_table(spark, table)
    return before, after


FILE_VIEWS = ("census_files_parquet", "census_files_json", "census_files_csv")


def views_over_exports(clean: DataFrame, folder: str) -> dict[str, str]:
    """Export clean rows as Parquet, JSON lines and CSV with a header, and define a temporary
    view over each file set.  Returns view name by format."""
    spark = clean.sparkSession
    write_parquet(clean, f"{folder}/parquet")
    written = read_parquet(spark, f"{folder}/parquet")
    write_json(written, f"{folder}/json")
    write_csv(written, f"{folder}/csv", header=True)
    return {
        "parquet": catalog.create_view_over_files(spark, FILE_VIEWS[0], "parquet", f"{folder}/parquet"),
        "json": catalog.create_view_over_files(
            spark, FILE_VIEWS[1], "json", f"{folder}/json", schema_ddl=CENSUS_SCHEMA
        ),
        "csv": catalog.create_view_over_files(
            spark, FILE_VIEWS[2], "csv", f"{folder}/csv", schema_ddl=CENSUS_SCHEMA,
            options={"header": "true", **CSV_EXACT_READ},
        ),
    }


def column_listing(spark: SparkSession, table: str, database: str = DATABASE) -> DataFrame:
    """Columns of ``table`` from the catalog, after checking the database and table listings."""
    databases = {r[0] for r in catalog.list_databases(spark).collect()}
    if database not in databases:
        raise RuntimeError(f"database {database!r} is missing from the catalog")
    tables = {r.tableName for r in catalog.list_tables(spark, database).collect()}
    if table.split(".")[-1] not in tables:
        raise RuntimeError(f"table {table!r} is missing from database {database!r}")
    return catalog.list_columns(spark, table)


# --- jobs over a folder of source tables -----------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "census_lines")


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_census(_lines(spark, source_dir))[0]


def census_table_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_census_tables(spark, _lines(spark, source_dir))


def census_table_zero_blanks(spark: SparkSession, source_dir: str) -> DataFrame:
    return rewrite_zero_blanks(spark, _lines(spark, source_dir))


def _stored(spark: SparkSession, source_dir: str, table: str = "census_partitioned") -> str:
    """The partitioned table, loaded only if the census files are not those it was built from."""
    source = files_version(spark, f"{source_dir.rstrip('/')}/census_lines.parquet")
    name = f"{DATABASE}.{table}"
    if spark.catalog.tableExists(name) and catalog.table_property(spark, name, SOURCE_PROPERTY) == source:
        return name
    return partitioned_table(spark, _clean(spark, source_dir), table=table, source=source)


def census_partitioned_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.table(_stored(spark, source_dir))


def census_selected_stats(
    spark: SparkSession, source_dir: str, districts: Sequence[str] = SELECTED_DISTRICTS
) -> DataFrame:
    return selected_stats(spark.table(_stored(spark, source_dir)), districts)


def catalog_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_listing(spark, _stored(spark, source_dir))


def census_partitioned_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_partitioned(
        _clean(spark, source_dir), output_path(spark, source_dir, "census", "export")
    )


def census_external_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _clean(spark, source_dir)
    folder = fresh_path(spark, "census", "external")
    catalog.ensure_database(spark, DATABASE, _database_location(spark, DATABASE))
    _, rows = external_table_over_growing_folder(
        spark,
        clean.where(F.col("cod_distrito") % 2 != 0),
        clean.where(F.col("cod_distrito") % 2 == 0),
        folder,
        f"{DATABASE}.census_external",
    )
    return rows


def census_view_over_files(spark: SparkSession, source_dir: str) -> DataFrame:
    views = views_over_exports(
        _clean(spark, source_dir), output_path(spark, source_dir, "census", "files")
    )
    return spark.sql(f"SELECT * FROM {views['csv']}")
