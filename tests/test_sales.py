import hashlib

import pytest

from tessera.functions.columns import conditional_hash
from tessera.plans import sales
from tests.conftest import TABLE_SETS, assert_same_bag, assert_same_list, duck_rows, table_dir

CASES = [
    (sales.sales_overview, sales.OVERVIEW_SQL),
    (sales.sales_top_product, sales.TOP_PRODUCT_SQL),
    (sales.sales_daily_products, sales.DAILY_PRODUCTS_SQL),
    (sales.sales_avg_revenue, sales.AVG_REVENUE_SQL),
    (sales.sales_quota_share, sales.QUOTA_SHARE_SQL),
    (sales.sales_seller_ranks, sales.SELLER_RANKS_SQL),
    (sales.sales_seller_ranks_for_product, sales.SELLER_RANKS_FOR_PRODUCT_0_SQL),
    (sales.bill_conditional_hash, sales.CONDITIONAL_HASH_SQL),
    (sales.sales_duplicate_bills, sales.DUPLICATE_BILLS_SQL),
    (sales.sales_daily_target_attainment, sales.DAILY_TARGET_ATTAINMENT_SQL),
]


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    src = table_dir(tables)
    assert_same_bag(job(spark, src), duck_rows(src, sql))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_daily_products_order(spark, tables):
    src = table_dir(tables)
    assert_same_list(sales.sales_daily_products(spark, src), duck_rows(src, sales.DAILY_PRODUCTS_SQL))


def _hashlib_hash(order_id, text):
    if text is None:
        return None
    if order_id % 2 == 0:
        out = text
        for _ in range(text.count("A")):
            out = hashlib.md5(out.encode("utf-8")).hexdigest()
        return out
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_conditional_hash_edge_rows(spark):
    # Made-up bill texts: no, one and several capital As, non-ASCII, empty and NULL text.
    rows = [
        (2, "no capitals here"),
        (4, "one A"),
        (6, "AAA three"),
        (8, "ÀÁ non-ASCII A"),
        (3, "odd id"),
        (5, "ñandú A"),
        (10, None),
        (-2, "negative even A"),
        (12, ""),
    ]
    df = spark.createDataFrame(rows, "order_id long, text string")
    got = df.select("order_id", conditional_hash("order_id", "text").alias("h")).collect()
    assert {(r.order_id, r.h) for r in got} == {(o, _hashlib_hash(o, t)) for o, t in rows}


def test_seller_ranks_ties_and_zero_targets(spark):
    # Made-up order rows and seller targets.
    orders = spark.createDataFrame(
        [
            # product 1: sellers 10 (9 pieces), 11 and 12 tied at 5, 13 at 1
            (1, 1, 10, 9), (2, 1, 11, 5), (3, 1, 12, 5), (4, 1, 13, 1),
            # product 2: a single seller has no second rank
            (5, 2, 10, 3),
            # product 3: two sellers, the second is also the worst
            (6, 3, 10, 4), (7, 3, 11, 2),
            (8, None, 10, 4), (9, 3, None, 4), (10, 3, 12, None),
        ],
        "order_id long, product_id long, seller_id long, num_pieces_sold int",
    )
    pairs = {tuple(r) for r in sales.seller_rank_pairs(orders).collect()}
    assert pairs == {(1, 11, 13), (1, 12, 13)}
    same = {tuple(r) for r in sales.seller_rank_pairs(orders, require_different=False).collect()}
    assert (3, 11, 11) in same and (1, 11, 13) in same

    sellers = spark.createDataFrame(
        [(10, "a", 0), (11, "b", None), (12, "c", 4), (99, "z", 1)],
        "seller_id long, seller_name string, daily_target int",
    )
    shares = {r.seller_id: r.avg_quota_share for r in sales.quota_share(orders, sellers).collect()}
    assert shares[10] is None and shares[11] is None
    assert shares[12] == pytest.approx(5 / 4)
    assert 99 not in shares


def test_avg_revenue_plan_aggregates_before_join(spark):
    src = table_dir("sf0.001")
    plan = sales.sales_avg_revenue(spark, src)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(num_pieces_sold)]" in plan
    assert "ReadSchema: struct<product_id:bigint,num_pieces_sold:int>" in plan


def test_sql_function_matches_column_expression(spark):
    from tessera.functions.sql_functions import register_bill_hash

    name = register_bill_hash(spark)
    orders = spark.read.parquet(f"{table_dir('odd')}/order_bills.parquet")
    orders.createOrReplaceTempView("bills_for_sql_function")
    via_sql = spark.sql(
        f"SELECT order_id, {name}(order_id, bill_raw_text) AS hashed_bill FROM bills_for_sql_function"
    )
    assert "PythonUDF" not in via_sql._jdf.queryExecution().executedPlan().toString()
    assert_same_bag(via_sql, [tuple(r) for r in sales.hashed_bills(orders).collect()])
