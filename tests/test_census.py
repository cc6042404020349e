import csv

import pytest

from tessera.plans import census as cs
from tessera.session import output_path
from tests.conftest import TABLE_SETS, assert_same_bag, assert_same_list, duck_rows, table_dir

BAG_CASES = [
    (cs.clean_rows, cs.CLEAN_CENSUS_SQL),
    (cs.census_neighbourhoods, cs.NEIGHBOURHOODS_SQL),
    (cs.census_neighbourhood_count, cs.NEIGHBOURHOOD_COUNT_SQL),
    (cs.census_annotate, cs.ANNOTATE_SQL),
    (cs.census_totals, cs.TOTALS_SQL),
    (cs.census_total_by_join, cs.TOTAL_BY_JOIN_SQL),
    (cs.census_total_by_window, cs.TOTAL_BY_WINDOW_SQL),
    (cs.census_selected_totals, cs.SELECTED_TOTALS_SQL),
]


def _clean_sql_rows(src):
    return duck_rows(src, f"SELECT {', '.join(cs.CENSUS_COLUMNS)} FROM ({cs.CLEAN_CENSUS_SQL})")


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job,sql", BAG_CASES, ids=[c[0].__name__ for c in BAG_CASES])
def test_matches_sql(spark, tables, job, sql):
    src = table_dir(tables)
    want = _clean_sql_rows(src) if job is cs.clean_rows else duck_rows(src, sql)
    assert_same_bag(job(spark, src), want)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_pivot_and_shares_in_order(spark, tables):
    src = table_dir(tables)
    assert_same_list(cs.census_age_pivot(spark, src), duck_rows(src, cs.AGE_PIVOT_SQL))
    assert_same_list(cs.census_age_shares(spark, src), duck_rows(src, cs.AGE_SHARES_SQL))


def _python_clean(lines):
    """Brute-force reading of census lines with Python's csv module."""
    out, rejects = [], []
    for line in lines:
        if line == cs.CENSUS_HEADER:
            continue
        f = next(csv.reader([line], delimiter=";")) if line else []
        row = None
        if len(f) == 12:
            row = []
            for c, v in zip(cs.CENSUS_COLUMNS, f):
                if c in cs.NAME_COLUMNS:
                    row.append(v.strip(" ") if v != "" else None)
                elif c in cs.COUNT_COLUMNS:
                    row.append(0 if v == "" else (int(v) if v.lstrip("+-").isdigit() else "bad"))
                else:
                    row.append(int(v) if v.lstrip("+-").isdigit() else "bad")
            if "bad" in row:
                row = None
        if row is None:
            rejects.append((line,))
        else:
            out.append(tuple(row))
    return out, rejects


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_ingest_matches_python_csv(spark, tables):
    src = table_dir(tables)
    lines = [r[0] for r in duck_rows(src, "SELECT value FROM census_lines")]
    want, want_rejects = _python_clean(lines)
    got = cs.census_ingest(spark, src)
    assert got.columns == list(cs.CENSUS_COLUMNS)
    assert_same_bag(got, want)
    rejects = spark.read.parquet(output_path(spark, src, "census", "ingest") + "/rejects")
    assert_same_bag(rejects, want_rejects)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_regex_parse_agrees_with_clean_rows(spark, tables):
    src = table_dir(tables)
    parsed = cs.census_parse_regex(spark, src)
    data_lines = duck_rows(src, f"SELECT count(*) FROM census_lines WHERE value <> '{cs._header_sql}'")[0][0]
    assert parsed.count() == data_lines
    matched = parsed.where("cod_distrito IS NOT NULL")
    assert_same_bag(matched, [r for r in _clean_sql_rows(src)])
    assert_same_bag(parsed, duck_rows(src, cs.PARSE_REGEX_SQL))


def test_edge_rows(spark):
    # Made-up census lines: quoted and unquoted blanks, padding, accents, a short line.
    lines = [
        cs.CENSUS_HEADER,
        '1;"CENTRO   ";101;"PALACIO  ";1;1001;1;5;"";;3;4',
        '2;ARGANZUELA;201;"IMPERIAL";1;2001;1;5;1;2;3;4',
        '3;"CHAMBERÍ ";301;"GAZTAMBIDE Y ALREDEDORES  ";1;3001;1;7;1;2;3;4',
        '4;"X";1;"Y";1;1;1;1;1;2;3',
        '5;"X";1;"Y";1;1;1;1;1;2;3;abc',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    clean, rejects = cs.clean_census(df)
    rows = {r.cod_distrito: r for r in clean.collect()}
    assert rows[1].desc_distrito == "CENTRO" and rows[1].espanoleshombres == 0
    assert rows[1].espanolesmujeres == 0 and rows[2].desc_distrito == "ARGANZUELA"
    assert rows[3].desc_distrito == "CHAMBERÍ" and rows[3].desc_barrio == "GAZTAMBIDE Y ALREDEDORES"
    assert rejects.count() == 2
    regex_rows = cs.parse_census_regex(df).collect()
    assert len(regex_rows) == 5 and sum(r.cod_distrito is None for r in regex_rows) == 2


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_rejects_match_sql(spark, tables):
    src = table_dir(tables)
    assert_same_bag(cs.census_rejects(spark, src), duck_rows(src, cs.CENSUS_REJECTS_SQL))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_join_totals_equal_window_totals(spark, tables):
    src = table_dir(tables)
    by_join = {
        (r.desc_distrito, r.desc_barrio): r.total_espanoleshombres
        for r in cs.census_total_by_join(spark, src).collect()
    }
    by_window = {(r.desc_distrito, r.desc_barrio): r.suma for r in cs.census_total_by_window(spark, src).collect()}
    assert by_join == by_window


def test_sum_pivot_and_descending_totals(spark):
    src = table_dir("odd")
    summed = cs.census_age_pivot(spark, src, measure="sum")
    assert_same_list(summed, duck_rows(src, cs.AGE_PIVOT_SQL.replace("avg(", "sum(")))
    totals = cs.census_totals(spark, src, descending=True).collect()
    keys = [(r.extranjerosmujeres, r.extranjeroshombres) for r in totals]
    assert keys == sorted(keys, reverse=True)
