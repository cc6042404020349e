"""File readers against the column parsers of the same text."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import census as cs
from tessera.session import fresh_path
from tessera.sources import readers
from tessera.sources.writers import write_json, write_text
from tests.conftest import assert_same_bag, normalized, table_dir

SRC = "odd"


def _lines(spark, table):
    return spark.read.parquet(os.path.join(table_dir(SRC), f"{table}.parquet"))


def test_text_files_with_file_names(spark):
    lines = _lines(spark, "weblog_lines")
    folder = fresh_path(spark, "test-text")
    write_text(lines.repartition(3), folder, "value")
    back = readers.read_text(spark, f"{folder}/*", with_file_name=True)
    assert_same_bag(back.select("value"), [tuple(r) for r in lines.select("value").collect()])
    files = {r.file_name for r in back.select("file_name").distinct().collect()}
    assert len(files) == 3 and all(f.endswith(".txt") for f in files)


def _account_file(spark):
    folder = fresh_path(spark, "test-accounts")
    write_text(_lines(spark, "account_lines"), folder, "value")
    return folder


def test_dialect_csv_file_matches_census_splitter(spark):
    folder = fresh_path(spark, "test-census-file")
    lines = _lines(spark, "census_lines")
    # Header first, as in an extract file.
    ordered = lines.where(F.col("value") == cs.CENSUS_HEADER).union(
        lines.where(F.col("value") != cs.CENSUS_HEADER)
    )
    write_text(ordered.coalesce(1), folder, "value")
    schema = ", ".join(f"{c} string" for c in cs.CENSUS_COLUMNS)
    from_file = readers.read_csv_dialect(spark, folder, schema, sep=";", header=True)
    shaped = cs.split_census(lines).where("__shape_ok").select(*cs.CENSUS_COLUMNS)
    # Every twelve-field line reads the same from the file as from the column.
    missing = normalized(tuple(r) for r in shaped.collect()) - normalized(
        tuple(r) for r in from_file.collect()
    )
    assert not missing
    assert from_file.count() == lines.where(
        (F.col("value") != cs.CENSUS_HEADER) & (F.col("value") != "")
    ).count()


@pytest.mark.parametrize("schema", [None, cs.CENSUS_SCHEMA])
def test_json_inferred_and_declared(spark, schema):
    clean = cs.clean_rows(spark, table_dir(SRC))
    folder = fresh_path(spark, "test-json")
    write_json(clean, folder)
    back = readers.read_json(spark, folder, schema).select(*cs.CENSUS_COLUMNS)
    if schema is None:
        back = back.select(
            *[F.col(c).cast("int") if c not in cs.NAME_COLUMNS else F.col(c) for c in cs.CENSUS_COLUMNS]
        )
    assert_same_bag(back, [tuple(r) for r in clean.collect()])


def test_declared_schema_csv_round_trip(spark):
    from tessera.plans.calls import FIRE_CALLS_SCHEMA, read_calls
    from tessera.sources.writers import write_csv

    calls = read_calls(spark, table_dir(SRC))
    folder = fresh_path(spark, "test-calls-csv")
    write_csv(calls, folder, header=True)
    back = readers.read_csv_schema(spark, folder, FIRE_CALLS_SCHEMA, nullValue="\u0000")
    assert back.schema.simpleString() == calls.schema.simpleString()
    assert_same_bag(back, [tuple(r) for r in calls.collect()])
