"""Shared fixtures: one local Spark session and a DuckDB runner over the same Parquet tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table sets comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf* table sets")
    return root


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


# Table sets every comparison runs on: a small regular one and one with NULLs and repeats.
TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` of ``source_dir`` as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(actual: DataFrame | list, expected: list[tuple]) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    got, want = normalized(tuple(r) for r in rows), normalized(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"bags differ: {sum(got.values())} vs {sum(want.values())} rows; "
            f"unexpected {extra}; missing {missing}"
        )


def assert_same_list(actual: DataFrame, expected: list[tuple]) -> None:
    got = [tuple(_norm(x) for x in r) for r in actual.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert got == want, f"first difference: {next((a, b) for a, b in zip(got, want) if a != b) if len(got) == len(want) else (len(got), len(want))}"
