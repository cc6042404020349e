"""Generic operators on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import blank_to_zero, count_or_zero, percent_of, strict_int
from tessera.operators.aggregates import collect_sorted, group_stats, keys_occurring_more_than, pivot_on
from tessera.operators.associations import associations
from tessera.operators.ranking import nth_per_group, top_k
from tessera.operators.sets import remove_values, union_distinct
from tessera.session import persisted
from tessera.sources.readers import literal_table, read_delimited, read_regex
from tests.conftest import table_dir


def test_remove_values_keeps_duplicates_of_the_rest(spark):
    left = literal_table(spark, [("a",), ("a",), ("b",), ("c",), (None,)], "w string")
    right = literal_table(spark, [("b",), (None,)], "w string")
    assert sorted(r.w for r in remove_values(left, right, ["w"]).collect()) == ["a", "a", "c"]
    assert union_distinct(left, right).count() == 4


def test_collect_sorted_keeps_every_occurrence(spark):
    rows = [("u", "b"), ("u", "a"), ("u", "b"), ("v", "c"), ("u", None)]
    df = literal_table(spark, rows, "k string, v string")
    got = {r.k: r.vs for r in collect_sorted(df, "k", "v", "vs").collect()}
    assert got == {"u": ["a", "b", "b"], "v": ["c"]}


def test_pivot_stats_having_and_ranks(spark):
    df = literal_table(
        spark,
        [(1, "X", 2), (1, "X", 4), (1, "Y", 5), (2, "Z", 7), (2, "X", None)],
        "g int, p string, m int",
    )
    piv = {r.g: (r.X, r.Y) for r in pivot_on(df, "g", "p", ["X", "Y"], "m").collect()}
    assert piv == {1: (3.0, 5.0), 2: (None, None)}
    stats = {r.p: tuple(r)[1:] for r in group_stats(df, ["p"], "m").collect()}
    assert stats["X"] == (2, 4, 3.0, 2)
    assert {r.p: r["count"] for r in keys_occurring_more_than(df, "p").collect()} == {"X": 3}
    second = nth_per_group(df.where("m IS NOT NULL"), ["g"], [F.col("m").desc()], 2).collect()
    assert sorted((r.g, r.m) for r in second) == [(1, 4)]
    assert [r.m for r in top_k(df, [F.col("m").desc_nulls_last()], 2).collect()] == [7, 5]


def test_scalar_helpers(spark):
    df = literal_table(spark, [("12",), (" 7",), ("x",), ("",), (None,), ("99999999999",)], "t string")
    rows = df.select(strict_int("t").alias("i"), count_or_zero("t").alias("c"), blank_to_zero("t").alias("z")).collect()
    assert [r.i for r in rows] == [12, None, None, None, None, None]
    assert [r.c for r in rows] == [12, None, None, 0, 0, None]
    assert [r.z for r in rows] == ["12", " 7", "x", "0", None, "99999999999"]
    shares = literal_table(spark, [(1.0, 3.0), (1.0, 0.0), (None, 1.0), (1.0, 8.0)], "a double, t double")
    assert [r.p for r in shares.select(percent_of("a", "t").alias("p")).collect()] == [33.33, None, None, 12.5]


def test_delimited_and_regex_readers(spark):
    lines = literal_table(spark, [("a::b::c",), ("a::",), ("x",)], "value string")
    rows = read_delimited(lines, "::", ["f0", "f1", "f2"]).collect()
    assert [tuple(r) for r in rows] == [("a", "b", "c"), ("a", "", None), ("x", None, None)]
    parsed = read_regex(lines, r"^(\w+)::(\w*)$", ["k", "v"]).collect()
    assert [tuple(r) for r in parsed] == [(None, None), ("a", ""), (None, None)]
    whole = read_regex(lines, r"^(.*)$", ["all"]).collect()
    assert [r[0] for r in whole] == ["a::b::c", "a::", "x"]


def test_persisted_releases_cache(spark):
    df = spark.range(5)
    with persisted(df) as cached:
        assert cached.count() == 5
        assert cached.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_nth_field_matches_split(spark):
    from tessera.functions.columns import field, has_fields, nth_field

    # Made-up lines with leading, trailing and doubled separators.
    lines = literal_table(spark, [("a b c",), ("a",), ("",), (" x  y ",), ("p q",)], "value string")
    for i in range(4):
        got = lines.select(nth_field("value", i).alias("n"), field("value", i).alias("f")).collect()
        assert [r.n for r in got] == [r.f for r in got]
    three = [r.k for r in lines.select(has_fields("value", 3).alias("k")).collect()]
    assert three == [True, False, False, True, False]



def test_command_line_runs_a_job(spark, tmp_path):
    from tessera.__main__ import main, resolve

    assert resolve("sales.sales_top_product").__name__ == "sales_top_product"
    with pytest.raises(SystemExit):
        resolve("sales.top_product")
    out = str(tmp_path / "top")
    main(["sales.sales_top_product", table_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1


def test_forms_with_other_rows_are_refused(spark):
    from tessera.operators.sets import require_same_rows

    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "n int, s string")
    require_same_rows({"a": a, "again": a.orderBy("n")})
    with pytest.raises(ValueError, match="differ"):
        require_same_rows({"a": a, "distinct": a.distinct()})


def test_associations_at_their_limits(spark):
    # b follows from a, c is independent of both, d has one value, e is never known.
    rows = [(i % 6, str(i % 6 // 2), i // 6, "x", None) for i in range(36)]
    table = spark.createDataFrame(rows, "a int, b string, c int, d string, e string")
    got = {(r.column_a, r.column_b): (r.n, r.strength) for r in associations(table, "edcba").collect()}
    assert len(got) == 10 and got["a", "b"] == (36, pytest.approx(1)) and got["a", "c"] == (36, 0.0) and got["b", "c"] == (36, 0.0)
    assert got["a", "d"] == (36, None) and got["d", "e"] == (0, None)
