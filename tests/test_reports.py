"""Reports and loads that combine several steps, against DuckDB or small made-up rows."""

from collections import Counter

import pytest

from tessera.plans import census, flights, matches
from tessera.session import fresh_path
from tessera.sources.readers import read_source
from tests.conftest import TABLE_SETS, assert_same_bag, table_dir


def test_flight_summaries_of_both_formats_merge(spark):
    # Made-up summary lines, some of them deliberately broken.
    csv, json = "flights/desk001/csv/2015-summary.csv", "flights/desk001/json/2015-summary.json"
    lines = [
        (csv, "DEST_COUNTRY_NAME,ORIGIN_COUNTRY_NAME,count"), (csv, 'Peru,"Korea, South",7'), (csv, 'Peru,"Korea, South",7'),
        (csv, ""), (csv, "Peru,Chile,n/a"), (csv, 'Peru,Chile,"1,024"'), (csv, "Peru,,3"), (csv, "Peru,Chi"), (csv, "Peru,Chile,5"),
        (json, '{"ORIGIN_COUNTRY_NAME": "Korea, South", "DEST_COUNTRY_NAME":"Peru","count":7}'),
        (json, '{"DEST_COUNTRY_NAME":"C\\u00f4te","ORIGIN_COUNTRY_NAME":"Peru","count":1}'),
        (json, '{"DEST_COUNTRY_NAME":"Peru","ORIGIN_COUNTRY_NAME":"Chile","count":"5"}'),
        (json, '{"DEST_COUNTRY_NAME":"Peru","ORIGIN_COUNTRY_NAME":"Chi'), (json, ""),
        (json, '{"DEST_COUNTRY_NAME":"","ORIGIN_COUNTRY_NAME":"Chile","count":2}'),
    ]
    folder = fresh_path(spark, "test-flights")
    want = [(2015, "Peru", "Korea, South", 7, True, True), (2015, "Peru", "Chile", 5, True, False), (2015, "Côte", "Peru", 1, False, True)]
    table = spark.createDataFrame(lines, "file_name string, value string")
    assert_same_bag(flights.ingest_flights(table, folder, "flights.test_summaries"), want)
    bad = spark.read.parquet(f"{folder}/quarantine").groupBy("file_name").count()
    assert_same_bag(bad, [(csv, 4), (json, 3)])
    again = flights.ingest_flights(table.limit(15), fresh_path(spark, "test-flights"), "flights.test_summaries")
    assert_same_bag(again, want)


def test_flight_deliveries_without_a_format_or_any_line(spark):
    json = "flights/desk001/json/2015-summary.json"
    row = (json, '{"DEST_COUNTRY_NAME":"Peru","ORIGIN_COUNTRY_NAME":"Chile","count":2}')
    schema = "file_name string, value string"
    one = flights.ingest_flights(spark.createDataFrame([row], schema), fresh_path(spark, "test-flights"), "flights.test_one")
    assert_same_bag(one, [(2015, "Peru", "Chile", 2, False, True)])
    none = flights.ingest_flights(spark.createDataFrame([], schema), fresh_path(spark, "test-flights"), "flights.test_none")
    assert none.count() == 0 and none.columns == one.columns


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_delivery_differences(spark, tables):
    source = table_dir(tables)
    folder = flights.lay_out_files(read_source(spark, source, "flight_summaries"), fresh_path(spark, "test-flights"))
    want, sizes = Counter(), Counter()
    for sign, rows in ((1, flights.read_csv_summaries(spark, folder)), (-1, flights.read_json_summaries(spark, folder))):
        for r in rows.where("good").collect():
            key = (r.file_name.split("/")[1], r.year, r.DEST_COUNTRY_NAME, r.ORIGIN_COUNTRY_NAME, r["count"])
            want[(key, sign)] += 1
            sizes[key[:2]] += sign
    both = {k for k, _ in want}
    rows = [(*k, want[(k, 1)], want[(k, -1)]) for k in both if want[(k, 1)] != want[(k, -1)]]
    got = flights.flights_delivery_diff(spark, source).collect()
    assert rows
    assert_same_bag(got, rows)
    balance = Counter()
    for r in got:
        balance[(r.desk, r.year)] += r.n_csv - r.n_json
    assert {k: v for k, v in balance.items() if v} == {k: v for k, v in sizes.items() if v}


def test_unbeaten_runs_join_days_and_prefer_the_earliest(spark):
    # Made-up results: A plays twice on one day, loses once, and has two runs of three matches.
    def line(day, home, away, goals):
        return (f"1::2000-01::1::{home}::{away}::{goals[0]}::{goals[1]}::{day}::{day[3:5]}",)

    lines = [
        line("01/02/2000", "A", "B", (1, 0)), line("01/02/2000", "C", "A", (1, 1)), line("09/02/2000", "A", "C", (2, 2)),
        line("20/02/2000", "A", "B", (0, 1)), line("20/02/2000", "A", "C", (5, 1)), line("30/02/2000", "A", "C", (0, 9)),
        line("01/03/2000", "B", "A", (0, 1)), line("02/03/2000", "A", "A", (1, 1)), line("2000-03-03", "A", "C", (0, 9)),
        line("04/03/2000", "D", "A", (0, 3)), line("04/03/2000", "D", "A", (0, 3)),
    ]
    runs = matches.unbeaten_runs(matches.played_matches(spark.createDataFrame(lines, "value string")))
    got = {r.team: (r.matches, str(r.first_date), str(r.last_date)) for r in runs.collect()}
    assert got == {
        "A": (3, "2000-02-01", "2000-02-09"), "B": (1, "2000-02-20", "2000-02-20"), "C": (2, "2000-02-01", "2000-02-09"),
    }


def test_blank_census_names_read_alike_however_written(spark):
    # Made-up census lines with blank names, quoted and not.
    lines = [('1;"";2;;3;4;5;6;"7";"";;8',)]
    table = spark.createDataFrame(lines, "value string")
    want = [(1, "", 2, "", 3, 4, 5, 6, 7, 0, 0, 8)]
    assert_same_bag(census.clean_census(table)[0], want)
    assert_same_bag(census.parse_census_regex(table), want)
