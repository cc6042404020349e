import pytest
from pyspark.sql import functions as F

from tessera.plans import census as cs
from tessera.plans import census_tables as ct
from tests.conftest import assert_same_bag, assert_same_list, duck_rows, table_dir

SRC = "odd"


@pytest.fixture(scope="module")
def clean_expected():
    src = table_dir(SRC)
    return duck_rows(src, f"SELECT {', '.join(cs.CENSUS_COLUMNS)} FROM ({cs.CLEAN_CENSUS_SQL})")


def _as_partitioned(rows):
    idx = [cs.CENSUS_COLUMNS.index(c) for c in ct.DATA_COLUMNS + ct.PARTITION_KEYS]
    return [tuple(r[i] for i in idx) for r in rows]


def test_table_build_twice_gives_same_table(spark, clean_expected):
    src = table_dir(SRC)
    first = ct.census_table_build(spark, src)
    assert_same_bag(first, clean_expected)
    again = ct.census_table_build(spark, src)
    assert_same_bag(again, clean_expected)
    raw_rows = spark.table("census.census_raw").count()
    assert raw_rows == duck_rows(src, f"SELECT count(*) FROM census_lines WHERE value <> '{cs._header_sql}'")[0][0]


def test_zero_blanks_rewrite_in_place(spark, clean_expected):
    src = table_dir(SRC)
    out = ct.census_table_zero_blanks(spark, src)
    assert [f.dataType.simpleString() for f in out.schema.fields][-4:] == ["string"] * 4
    rows = out.collect()
    assert all(r[c] != "" for r in rows for c in cs.COUNT_COLUMNS)
    as_ints = [tuple(int(v) if c in cs.COUNT_COLUMNS else v for c, v in zip(cs.CENSUS_COLUMNS, r)) for r in rows]
    assert_same_bag(as_ints, clean_expected)
    assert "census_text" in {t.name for t in spark.catalog.listTables("census")}


def test_partitioned_table_dynamic_overwrite_and_pruning(spark, clean_expected):
    src = table_dir(SRC)
    table = ct.partitioned_table(spark, cs.clean_rows(spark, src), table="census_part_test")
    assert_same_bag(spark.table(table), _as_partitioned(clean_expected))
    # Overwriting with the rows of one district replaces only that district's partitions.
    centro = cs.clean_rows(spark, src).where(F.col("desc_distrito") == "CENTRO").limit(3)
    ct.partitioned_table(spark, centro, table="census_part_test")
    kept = spark.table(table).where(F.col("desc_distrito") != "CENTRO").count()
    assert kept == sum(1 for r in clean_expected if r[1] != "CENTRO")
    ct.partitioned_table(spark, cs.clean_rows(spark, src), table="census_part_test")
    assert_same_bag(spark.table(table), _as_partitioned(clean_expected))
    stats = ct.census_selected_stats(spark, src)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [desc_distrito" in plan and "IN (CENTRO,LATINA" in plan
    assert_same_list(stats, duck_rows(src, cs.SELECTED_STATS_SQL))


def test_catalog_listing(spark):
    listing = ct.catalog_listing(spark, table_dir(SRC)).collect()
    assert len(listing) == 12
    flags = {r.column_name: (r.data_type, r.is_partition) for r in listing}
    assert flags["desc_distrito"] == ("string", True) and flags["cod_distrito"] == ("int", False)
    assert sum(r.is_partition for r in listing) == 2


def test_partitioned_export_round_trips(spark, clean_expected):
    src = table_dir(SRC)
    out = ct.census_partitioned_export(spark, src)
    assert tuple(out.columns) == ct.DATA_COLUMNS + ct.PARTITION_KEYS
    assert_same_bag(out, _as_partitioned(clean_expected))
    csv_back = ct.read_partitioned_csv(spark, ct.output_path(spark, src, "census", "export"))
    assert_same_bag(csv_back, _as_partitioned(clean_expected))


def test_views_over_files_agree(spark, clean_expected):
    src = table_dir(SRC)
    out = ct.census_view_over_files(spark, src)
    assert_same_bag(out, clean_expected)
    for view in ct.FILE_VIEWS:
        typed = spark.sql(f"SELECT {', '.join(cs.CENSUS_COLUMNS)} FROM {view}")
        assert_same_bag(typed, clean_expected)


def test_partitioned_table_follows_its_source(spark):
    small, odd = table_dir("sf0.001"), table_dir(SRC)
    first = ct.census_partitioned_table(spark, small).count()
    assert ct.census_partitioned_table(spark, odd).count() == len(
        duck_rows(odd, f"SELECT 1 FROM ({cs.CLEAN_CENSUS_SQL})")
    )
    assert ct.census_partitioned_table(spark, small).count() == first


def test_full_load_drops_partitions_that_the_input_lacks(spark):
    clean = cs.clean_rows(spark, table_dir(SRC))
    table = ct.partitioned_table(spark, clean, table="census_reload_test", source="first")
    less = clean.where(F.col("desc_distrito") != "CENTRO")
    ct.partitioned_table(spark, less, table="census_reload_test", source="second")
    assert spark.table(table).count() == less.count() < clean.count()
