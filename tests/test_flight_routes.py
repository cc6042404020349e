"""Hub scores and route forecasts against plain computations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.plans import flight_routes as fr
from tests.conftest import TABLE_SETS, table_dir

SCHEMA = "year int, ORIGIN_COUNTRY_NAME string, DEST_COUNTRY_NAME string, traffic long"


def exact_scores(rows, d=0.85):
    """Solve the equations of one year at once."""
    names = sorted({c for _, o, t, _ in rows for c in (o, t)})
    at, n = {c: i for i, c in enumerate(names)}, len(names)
    flow = np.zeros((n, n))
    for _, o, t, x in rows:
        flow[at[t], at[o]] += x
    out = flow.sum(axis=0)
    share = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - d * share, np.full(n, (1 - d) / n))))


def check_scores(traffic, got):
    years = defaultdict(list)
    for row in traffic:
        years[row[0]].append(tuple(row))
    want = {(y, c): s for y, rows in years.items() for c, s in exact_scores(rows).items()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-4) for k in want)
    assert all(math.isclose(sum(s for (y, _), s in got.items() if y == year), 1) for year in years)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_scores_of_the_tables(spark, tables):
    traffic = fr._traffic(spark, table_dir(tables)).select("year", *fr.ROUTE, "traffic").collect()
    check_scores(traffic, {(r.year, r.country): r.score for r in fr.flights_hub_scores(spark, table_dir(tables)).collect()})


def test_scores_with_dead_ends_circles_and_home_routes(spark):
    draw = random.Random(3)
    rows = {(2001, "a", "b"): 5, (2001, "b", "a"): 1, (2001, "c", "c"): 9, (2002, "x", "y"): 2}
    rows |= {(2003, f"o{draw.randrange(12)}", f"{draw.choice('od')}{draw.randrange(12)}"): draw.randrange(1, 10**6) for _ in range(60)}
    rows = [(*k, v) for k, v in rows.items()]
    check_scores(rows, {(r.year, r.country): r.score for r in fr.hub_scores(spark.createDataFrame(rows, SCHEMA)).collect()})


def test_scores_are_not_broadcast(spark, capsys, monkeypatch):
    plans, stored = [], fr.stored

    def explained(df, path):
        if "before" in df.columns:
            df.explain()
            plans.append(capsys.readouterr().out)
        return stored(df, path)

    monkeypatch.setattr(fr, "stored", explained)
    fr.hub_scores(spark.createDataFrame([(2001, "a", "b", 5), (2001, "b", "a", 1)], SCHEMA), damping=0.01)
    assert plans and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def noisy_routes(latest_factor=1):
    draw = random.Random(8)
    rows = []
    for i in range(600):
        size = draw.uniform(3, 9)
        for year in range(2010, 2019):
            traffic = round(math.exp(size + draw.gauss(0, 0.15)))
            if draw.random() < 0.9:
                rows.append((year, f"o{i}", "d", traffic * (latest_factor if year == 2018 else 1)))
    return rows


def forecasts(spark, rows):
    return {(r[0], r[2]): (r.forecast, r.actual) for r in fr.forecast_routes(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_forecasts_beat_the_year_before(spark):
    rows = noisy_routes()
    known = {(o, y): x for y, o, _, x in rows}
    got = forecasts(spark, rows)
    assert got.keys() == {(o, y) for y in (2018, 2019) for o in {o for z, o, _, _ in rows if z < y}}
    assert all(f > 0 and a == known.get(k) for k, (f, a) in got.items())
    both = [k for k in got if k in known and (k[0], 2017) in known]
    miss = lambda f: sum(abs(math.log(f(k) / known[k])) for k in both) / len(both)
    assert len(both) >= 450 and miss(lambda k: got[k][0]) < 0.9 * miss(lambda k: known[k[0], 2017])


def test_forecasts_know_only_earlier_years(spark):
    one, other = (forecasts(spark, noisy_routes(f)) for f in (1, 50))
    of = lambda found, year: {k: v[0] for k, v in found.items() if k[1] == year}
    assert of(one, 2018) == of(other, 2018) and of(one, 2019) != of(other, 2019)


def test_no_traffic(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert fr.forecast_routes(none).count() == 0 and fr.hub_scores(none).count() == 0
    first = spark.createDataFrame([(2001, "a", "b", 7)], SCHEMA)
    assert [(r.year, round(r.forecast, 6), r.actual) for r in fr.forecast_routes(first).collect()] == [(2002, 7.0, None)]
