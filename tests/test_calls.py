import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import calls as fc
from tessera.session import job_path, output_path
from tests.conftest import TABLE_SETS, assert_same_bag, assert_same_list, duck_rows, table_dir

ORDERED = [
    (fc.calls_years, fc.YEARS_SQL),
    (fc.calls_top_types, fc.TOP_TYPES_SQL),
    (fc.calls_by_month, fc.BY_MONTH_SQL),
    (fc.calls_by_neighbourhood, fc.BY_NEIGHBOURHOOD_SQL),
    (fc.calls_slowest_neighbourhoods, fc.SLOWEST_NEIGHBOURHOODS_SQL),
    (fc.calls_by_week, fc.BY_WEEK_SQL),
]
BAGS = [
    (fc.calls_ingest, fc.TYPED_CALLS_SQL),
    (fc.calls_export, fc.TYPED_CALLS_SQL),
    (fc.calls_excluding_type, fc.EXCLUDING_TYPE_SQL),
    (fc.calls_types, fc.TYPES_SQL),
    (fc.calls_delayed, fc.DELAYED_SQL),
    (fc.calls_summary, fc.SUMMARY_SQL),
    (fc.calls_types_in_year, fc.TYPES_IN_YEAR_SQL),
    (fc.calls_by_area_and_zip, fc.BY_AREA_AND_ZIP_SQL),
    (fc.calls_units_per_call, fc.UNITS_PER_CALL_SQL),
    (fc.calls_types_count, fc.TYPES_COUNT_SQL),
    (fc.calls_associations, fc.ASSOCIATIONS_SQL),
]


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_reports(spark, tables, job, sql):
    src = table_dir(tables)
    assert_same_list(job(spark, src), duck_rows(src, sql))


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job,sql", BAGS, ids=[c[0].__name__ for c in BAGS])
def test_bag_reports(spark, tables, job, sql):
    src = table_dir(tables)
    assert_same_bag(job(spark, src), duck_rows(src, sql))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_export_reads_back_in_every_format(spark, tables):
    src = table_dir(tables)
    typed = fc.calls_export(spark, src)
    expected = duck_rows(src, fc.TYPED_CALLS_SQL)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in typed.schema.fields)
    folder = output_path(spark, src, "calls", "export")
    for fmt in ("json", "csv"):
        assert_same_bag(fc.read_export(spark, folder, fmt, schema), expected)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_inferred_types(spark, tables):
    src = table_dir(tables)
    out = fc.calls_read_inferred(spark, src)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["CallNumber"] == "int" and types["StationArea"] == "int"
    assert types["Delay"] == "double" and types["CallDate"] == "string"
    assert types["ALSUnit"] == "boolean" and types["Box"] == "int"
    assert_same_bag(out, duck_rows(src, fc.READ_INFERRED_SQL))


def test_date_shapes(spark):
    # Made-up call dates and availability times in valid and invalid shapes.
    rows = [
        ("02/01/2016", "12/31/2018 12:00:01 AM"),
        ("2016-02-01", "12/31/2018 12:00:01 PM"),
        ("11/26/18", "12/31/2018 01:00:01 PM"),
        ("13/01/2016", "12/31/2018 13:00:01 PM"),
        ("", None),
        ("02/30/2016", "12/31/2018 00:00:01 AM"),
    ]
    df = spark.createDataFrame(
        [(r[0], r[0], r[1], 1.0) for r in rows],
        "CallDate string, WatchDate string, AvailableDtTm string, Delay float",
    )
    out = fc.typed_calls(df).collect()
    assert [r.IncidentDate for r in out] == [dt.datetime(2016, 2, 1), None, None, None, None, None]
    assert [r.AvailableDtTS for r in out][:3] == [
        dt.datetime(2018, 12, 31, 0, 0, 1),
        dt.datetime(2018, 12, 31, 12, 0, 1),
        dt.datetime(2018, 12, 31, 13, 0, 1),
    ]
    assert out[3].AvailableDtTS is None and out[4].AvailableDtTS is None
    assert fc.typed_calls(df).columns[-3:] == ["IncidentDate", "OnWatchDate", "AvailableDtTS"]


def test_iso_week_one_can_hold_december(spark):
    df = spark.createDataFrame(
        [("12/31/2018",), ("01/01/2018",), ("12/30/2018",)], "CallDate string"
    ).withColumns(
        {
            "WatchDate": F.lit(None).cast("string"),
            "AvailableDtTm": F.lit(None).cast("string"),
            "Delay": F.lit(None).cast("float"),
        }
    )
    weeks = {r.week: r["count"] for r in fc.by_week(fc.typed_calls(df), 2018).collect()}
    assert weeks == {1: 2, 52: 1}


def test_avro_export_fails_clearly_or_round_trips(spark):
    from tessera.sources.readers import FormatUnavailable, format_available

    src = table_dir("sf0.001")
    if format_available(spark, "avro"):
        assert_same_bag(fc.calls_avro_export(spark, src), duck_rows(src, fc.TYPED_CALLS_SQL))
    else:
        with pytest.raises(FormatUnavailable, match="avro"):
            fc.calls_avro_export(spark, src)


def test_csv_round_trip_keeps_awkward_text(spark):
    from tessera.sources.readers import read_csv_exact
    from tessera.sources.writers import write_csv

    # Made-up text with separators, quotes, backslashes, padding, empty and NULL values.
    vals = ["a,b", 'say "hi"', "", None, "back\\slash", 'x\\"y', '"quoted"', " padded ", "\\N"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, s string")
    folder = job_path(spark, "test-csv-round-trip")
    write_csv(df, folder, header=True)
    assert_same_bag(read_csv_exact(spark, folder, "i int, s string"), [(i, v) for i, v in enumerate(vals)])


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_delay_quartiles_match_sql(spark, tables):
    src = table_dir(tables)
    assert_same_bag(fc.calls_delay_quartiles(spark, src), duck_rows(src, fc.DELAY_QUARTILES_SQL))


def test_delay_quartiles_interpolate(spark):
    import statistics

    # Made-up delays for one battalion and year, with a repeated value.
    delays = [1.0, 2.0, 2.0, 4.0, 10.0]
    rows = [("B01", dt.datetime(2018, 5, 1), d) for d in delays] + [("B01", dt.datetime(2018, 5, 2), None)]
    typed = spark.createDataFrame(rows, "Battalion string, IncidentDate timestamp, ResponseDelayedinMins float")
    got = fc.delay_quartiles(typed).first()
    q = statistics.quantiles(delays, n=4, method="inclusive")
    assert (got.n_delays, got.q1_delay, got.median_delay, got.q3_delay) == (5, q[0], q[1], q[2])
