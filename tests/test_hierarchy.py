"""Branches of a hierarchy, against following every chain one step at a time."""

import random

import pytest

from tessera.operators import hierarchy
from tessera.plans import staff
from tests.conftest import TABLE_SETS, assert_same_bag, duck_rows, table_dir


def followed(parent):
    """Walk up from every node; circles give no top and no level."""
    rows, below = {}, dict.fromkeys(parent, 0)
    for node in parent:
        seen, at = {node}, node
        while parent.get(parent[at], "none") != "none" and parent[at] not in seen:
            at = parent[at]
            seen.add(at)
        ends = parent.get(parent[at], "none") == "none"
        rows[node] = (at, len(seen) - 1) if ends else (None, None)
        for other in seen - {node}:
            below[other] += 1
    return [(n, *rows[n], below[n]) for n in parent]


def branches_of(spark, parent):
    nodes = spark.createDataFrame(list(parent.items()), "id long, boss long")
    return hierarchy.branches(nodes, "id", "boss")


@pytest.mark.parametrize("seed", range(4))
def test_random_links_match_walking_up(spark, seed):
    draw = random.Random(seed)
    size = 60
    # Half of the managers are anyone at all, which makes circles of all sizes with branches on them.
    parent = {n: draw.choice([draw.randrange(size), n // 2, n - 1, None, 999]) for n in range(size)}
    assert_same_bag(branches_of(spark, parent), followed(parent))


def test_circles_alone(spark):
    parent = {1: 1, 2: 3, 3: 4, 4: 2, 5: 4, 6: 5, 7: None}
    want = [(1, None, None, 0), (2, None, None, 4), (3, None, None, 4), (4, None, None, 4), (5, None, None, 1), (6, None, None, 0), (7, 7, 0, 0)]
    assert_same_bag(branches_of(spark, parent), want)


def test_no_nodes(spark):
    assert branches_of(spark, {1: None}).where("node > 1").count() == 0
    assert hierarchy.branches(spark.createDataFrame([], "id long, boss long"), "id", "boss").count() == 0


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    kept = hierarchy._kept
    monkeypatch.setattr(hierarchy, "_kept", lambda df: rounds.append(1) or kept(df))
    length = 10_000
    got = branches_of(spark, {n: n - 1 if n else None for n in range(length)})
    assert len(rounds) <= 17
    assert got.where(f"top = 0 AND level = node AND below = {length} - 1 - node").count() == length


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_reporting_lines(spark, tables):
    got = staff.staff_reporting_lines(spark, table_dir(tables))
    assert_same_bag(got, duck_rows(table_dir(tables), staff.REPORTING_LINES_SQL))
    assert got.columns == ["emp_id", "name", "top_emp_id", "level", "n_below"]
