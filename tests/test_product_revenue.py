"""Product revenue, bucketed tables and running totals."""

import random

import pytest

from tessera.operators.running import with_total_below
from tessera.plans import product_revenue as pr
from tests.conftest import TABLE_SETS, assert_same_bag, duck_rows, table_dir


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_pareto_matches_sql(spark, tables):
    got = pr.sales_product_pareto(spark, table_dir(tables))
    assert got.columns == ["product_id", "product_name", "orders", "pieces", "revenue", "revenue_share_to_here"]
    assert_same_bag(got, duck_rows(table_dir(tables), pr.PRODUCT_PARETO_SQL))


def test_total_below(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice([None, *range(30)]), draw.randrange(9)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, size int, n int")
    want = [(i, s, n, None if s is None else sum(m for _, t, m in rows if t is not None and t < s)) for i, s, n in rows]
    assert_same_bag(with_total_below(df, "size", "n", "below"), want)


def test_no_revenue_has_no_shares(spark):
    orders = spark.createDataFrame([], "order_id long, product_id long, num_pieces_sold int")
    products = spark.createDataFrame([(1, "a", 2.0), (2, "b", None)], "product_id long, product_name string, price double")
    assert_same_bag(pr.product_pareto(orders, products), [(1, "a", 0, 0, 0.0, None), (2, "b", 0, 0, None, None)])
