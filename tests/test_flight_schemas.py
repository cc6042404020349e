"""Types found in JSON files, against Python's own JSON reader."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import flight_schemas as fs
from tessera.session import fresh_path
from tests.conftest import TABLE_SETS, assert_same_bag, duck_rows, table_dir

FILE = "flights/desk001/json/2015-summary.json"


def distinct(pairs):
    if len({k for k, _ in pairs}) < len(pairs):
        raise ValueError("repeated field")
    return dict(pairs)


def refuse(text):
    raise ValueError(text)


def read_object(text):
    """The text's fields, or None unless it is one JSON object with distinct names."""
    try:
        found = json.loads(text, object_pairs_hook=distinct, parse_constant=refuse)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def type_name(value):
    if isinstance(value, int) and not isinstance(value, bool):
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {bool: "boolean", str: "string", float: "double", type(None): None}.get(type(value), "complex")


def merged(types):
    types = types - {None}
    if len(types) < 2:
        return next(iter(types), None)
    return "double" if types == {"bigint", "double"} else "string"


def report(lines):
    files, good = {name for name, _ in lines if name.endswith(".json")}, Counter()
    types, typed = {}, Counter()
    for name, text in lines:
        fields = read_object(text) if name.endswith(".json") and text.strip() else None
        if fields is not None:
            good[name] += 1
            for field, value in fields.items():
                types.setdefault(field, {}).setdefault(name, set()).add(type_name(value))
                typed[name, field] += value is not None
    rows = []
    for field, by_file in types.items():
        every = merged(set().union(*by_file.values()))
        for name in files:
            own = merged(by_file.get(name, set()))
            rows.append((name, field, own, every, good[name] - typed[name, field], own != every))
    return rows


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_report_on_tables(spark, tables):
    lines = duck_rows(table_dir(tables), "SELECT file_name, value FROM flight_summaries")
    assert_same_bag(fs.flights_schema_report(spark, table_dir(tables)), report(lines))


def test_mixed_types_bad_lines_and_clashing_names(spark):
    # Made-up lines that a delivery should not, but may hold.
    texts = [
        '{"a":1,"b":1.0,"c":true,"d":[1,{"x":2}],"e":null,"A":"upper"}', '{"a":12345678901234567890,"b":2,"c":"no","line":7}',
        '{"a":9007199254740993}', "{}", '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}] {}', '{"a":1}} {}', '{"a":1,"a":1}',
        "[1]", "5", "null", '{"a":NaN}', "{'a':1}", " ", "", ' {"b":1e2} ', '{"":3}', '{"a":1',
    ]
    other = "flights/desk002/json/2015-summary.json"
    lines = [(FILE, t) for t in texts] + [(other, '{"b":3}'), (other, "bad"), ("x.csv", '{"z":1}'), ("only-bad.json", "bad")]
    folder = fresh_path(spark, "test-schemas")
    got = fs.report_schemas(spark.createDataFrame(lines, "file_name string, value string"), folder, "flights.test_json")
    assert_same_bag(got, report(lines))
    bad = [(n, t) for n, t in lines if n.endswith(".json") and t.strip() and read_object(t) is None]
    assert_same_bag(spark.read.parquet(f"{folder}/quarantine"), bad)
    table = spark.table("flights.test_json")
    kept = [t for n, t in lines if n.endswith(".json") and read_object(t) is not None]
    assert Counter(r.line for r in table.collect()) == Counter(kept)
    first = table.where(F.col("line") == texts[0]).first().asDict()
    assert first["b"] == 1.0 and first["c"] == "true" and json.loads(first["d"]) == [1, {"x": 2}]
    assert first["A"] == "upper" and first["a_2"] == 1.0 and "line_2" in first and "field" in first


def test_no_json_lines(spark):
    none = spark.createDataFrame([], "file_name string, value string")
    assert fs.report_schemas(none, fresh_path(spark, "test-schemas"), "flights.test_json_none").count() == 0
