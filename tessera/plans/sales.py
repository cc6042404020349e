"""Sales analyses over order rows, the product catalogue and the seller list.

Inputs: ``order_bills(order_id, product_id, seller_id, date, num_pieces_sold, bill_raw_text)``,
``products(product_id, product_name, price)`` and ``sellers(seller_id, seller_name,
daily_target)``.

Order rows are heavily skewed (one product in a tenth of the rows, one seller in a third), so
every analysis that joins them to a lookup first aggregates the order rows down to one row
per product or seller.  The join then sees at most one row per key on each side and no hot
key ever reaches a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import conditional_hash
from tessera.operators.aggregates import keys_occurring_more_than
from tessera.operators.joins import bounded_broadcast
from tessera.operators.ranking import dense_ranks, top_k
from tessera.sources.readers import read_source

# --- operators over DataFrames ---------------------------------------------------------------


def overview(orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row: catalogue size, order rows, sellers, and distinct products that were sold."""
    return orders.agg(
        products.select(F.count(F.lit(1))).scalar().alias("n_products"),
        F.count(F.lit(1)).alias("n_orders"),
        sellers.select(F.count(F.lit(1))).scalar().alias("n_sellers"),
        F.count_distinct("product_id").alias("n_products_sold"),
    )


def top_product(orders: DataFrame) -> DataFrame:
    """The product in the most order rows (ties to the smallest id), with that count."""
    counts = (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    return top_k(counts, [F.col("n_orders").desc(), F.col("product_id").asc()], 1)


def daily_distinct_products(orders: DataFrame) -> DataFrame:
    """Distinct products sold per date, busiest date first."""
    return (
        orders.groupBy("date")
        .agg(F.count_distinct("product_id").alias("distinct_products"))
        .orderBy(F.col("distinct_products").desc(), F.col("date").asc())
    )


def average_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Mean of ``price * num_pieces_sold`` over order rows matched to the catalogue.

    Pieces are summed per product before the join (the mean over rows equals the sum of
    ``price * pieces_of_product`` over the row count), and the money is summed as an exact
    decimal so the answer does not depend on partitioning.
    """
    per_product = (
        orders.where(F.col("product_id").isNotNull() & F.col("num_pieces_sold").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("num_pieces_sold").alias("pieces"), F.count(F.lit(1)).alias("rows"))
    )
    priced = products.where(F.col("price").isNotNull()).select(
        "product_id", F.col("price").cast("decimal(24,12)").alias("price")
    )
    joined = per_product.join(priced, "product_id", "inner")
    revenue = F.col("price") * F.col("pieces").cast("decimal(13,0)")
    return joined.agg(
        F.try_divide(F.sum(revenue).cast("double"), F.sum("rows").cast("double")).alias(
            "avg_revenue"
        )
    )


def revenue_statement(orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per day and seller: orders, those without a price, revenue, and the seller's revenue to date.

    Copies of an order count once.  Orders are summed per day, seller and product before they meet
    the catalogue, so a product or seller with a large share of the orders reaches no join task.
    """
    once = orders.select("order_id", "date", "seller_id", "product_id", "num_pieces_sold").dropDuplicates(["order_id"])
    sold = once.groupBy("date", "seller_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count("num_pieces_sold").alias("counted"), F.sum("num_pieces_sold").alias("pieces")
    )
    prices = products.where(F.col("price").isNotNull()).select("product_id", F.col("price").cast("decimal(24,12)").alias("price"))
    priced = F.when(F.col("price").isNotNull(), F.col("counted")).otherwise(0)
    daily = sold.join(prices, "product_id", "left").groupBy("date", "seller_id").agg(
        F.sum("orders").alias("orders"),
        F.sum(F.col("orders") - priced).alias("unpriced_orders"),
        F.coalesce(F.sum(F.col("price") * F.col("pieces").cast("decimal(13,0)")), F.lit(0)).alias("revenue"),
    )
    to_date = Window.partitionBy("seller_id").orderBy("date")
    names = bounded_broadcast(sellers.select("seller_id", "seller_name"))
    return daily.withColumn("revenue_to_date", F.sum("revenue").over(to_date)).join(names, "seller_id", "left").select(
        "date", "seller_id", "seller_name", "orders", "unpriced_orders",
        F.col("revenue").cast("double").alias("revenue"), F.col("revenue_to_date").cast("double").alias("revenue_to_date"),
    )


def quota_share(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller, the mean of ``num_pieces_sold / daily_target`` over its order rows.

    A zero or NULL target, or NULL pieces, gives a NULL share that the mean skips.  Order rows
    are reduced to (rows, pieces, counted pieces) per seller before meeting the seller list,
    which is a bounded lookup and is broadcast after a size check.
    """
    per_seller = (
        orders.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.sum("num_pieces_sold").alias("pieces"),
            F.count("num_pieces_sold").alias("counted"),
        )
    )
    lookup = bounded_broadcast(sellers.select("seller_id", "daily_target"))
    joined = per_seller.join(lookup, "seller_id", "inner")
    target = F.when(F.col("daily_target") != 0, F.col("daily_target").cast("double"))
    mean_pieces = F.try_divide(F.col("pieces").cast("double"), F.col("counted").cast("double"))
    return joined.select("seller_id", F.try_divide(mean_pieces, target).alias("avg_quota_share"))


def daily_target_attainment(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and date: pieces sold, the daily target and pieces / target.

    Copies of an order row (same ``order_id``) count once.  The ratio is NULL for a zero or
    NULL target.  Pieces are summed per (seller, date) before the seller list (a checked
    small lookup) is joined, so the busiest seller never reaches a join task as raw rows.
    """
    unique_orders = orders.dropDuplicates(["order_id"])
    per_day = (
        unique_orders.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "date")
        .agg(F.sum("num_pieces_sold").alias("pieces"))
    )
    lookup = bounded_broadcast(sellers.select("seller_id", "daily_target"))
    joined = per_day.join(lookup, "seller_id", "inner")
    target = F.when(F.col("daily_target") != 0, F.col("daily_target").cast("double"))
    return joined.select(
        "seller_id",
        "date",
        "pieces",
        "daily_target",
        F.try_divide(F.col("pieces").cast("double"), target).alias("attainment"),
    )


def _seller_totals(orders: DataFrame) -> DataFrame:
    return (
        orders.where(
            F.col("product_id").isNotNull()
            & F.col("seller_id").isNotNull()
            & F.col("num_pieces_sold").isNotNull()
        )
        .groupBy("product_id", "seller_id")
        .agg(F.sum("num_pieces_sold").alias("pieces"))
    )


def seller_rank_pairs(orders: DataFrame, require_different: bool = True) -> DataFrame:
    """Per product, every (second-best seller, worst seller) pair by pieces sold.

    Ranks are dense, descending and ascending; ties multiply pairs and a product without a
    rank-2 seller yields nothing.  ``require_different`` drops pairs of one seller with itself.
    After the per-(product, seller) sum, a product's window holds one row per seller.
    """
    ranked = dense_ranks(_seller_totals(orders), ["product_id"], "pieces")
    second = ranked.where(F.col("rank_desc") == 2).select(
        "product_id", F.col("seller_id").alias("sec_most_seller_id")
    )
    least = ranked.where(F.col("rank_asc") == 1).select(
        "product_id", F.col("seller_id").alias("least_seller_id")
    )
    pairs = second.join(least, "product_id", "inner")
    if require_different:
        pairs = pairs.where(F.col("sec_most_seller_id") != F.col("least_seller_id"))
    return pairs.select("product_id", "sec_most_seller_id", "least_seller_id")


def hashed_bills(orders: DataFrame) -> DataFrame:
    """Each order row's bill text hashed by :func:`conditional_hash`."""
    return orders.select(
        "order_id", conditional_hash("order_id", "bill_raw_text").alias("hashed_bill")
    )


def duplicate_bills(hashed: DataFrame) -> DataFrame:
    """Hashed bills that occur on two or more rows, with their row counts."""
    return keys_occurring_more_than(hashed, "hashed_bill", 1, "count")


# --- jobs over a folder of source tables -----------------------------------------------------


def sales_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview(
        read_source(spark, source_dir, "order_bills"),
        read_source(spark, source_dir, "products"),
        read_source(spark, source_dir, "sellers"),
    )


def sales_top_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_product(read_source(spark, source_dir, "order_bills"))


def sales_daily_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_distinct_products(read_source(spark, source_dir, "order_bills"))


def sales_avg_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_revenue(
        read_source(spark, source_dir, "order_bills"), read_source(spark, source_dir, "products")
    )


def sales_revenue_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_statement(*[read_source(spark, source_dir, t) for t in ("order_bills", "products", "sellers")])


def sales_quota_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return quota_share(
        read_source(spark, source_dir, "order_bills"), read_source(spark, source_dir, "sellers")
    )


def sales_daily_target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_target_attainment(
        read_source(spark, source_dir, "order_bills"), read_source(spark, source_dir, "sellers")
    )


def sales_seller_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_rank_pairs(read_source(spark, source_dir, "order_bills"))


def sales_seller_ranks_for_product(
    spark: SparkSession, source_dir: str, product: int = 0
) -> DataFrame:
    orders = read_source(spark, source_dir, "order_bills").where(F.col("product_id") == product)
    return seller_rank_pairs(orders, require_different=False)


def bill_conditional_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    return hashed_bills(read_source(spark, source_dir, "order_bills"))


def sales_duplicate_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_bills(hashed_bills(read_source(spark, source_dir, "order_bills")))


# --- checking SQL (DuckDB dialect) over tables registered under their own names --------------

OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM products) AS n_products,
       (SELECT count(*) FROM order_bills) AS n_orders,
       (SELECT count(*) FROM sellers) AS n_sellers,
       (SELECT count(DISTINCT product_id) FROM order_bills) AS n_products_sold
"""

TOP_PRODUCT_SQL = """
SELECT product_id, count(*) AS n_orders FROM order_bills WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY n_orders DESC, product_id LIMIT 1
"""

DAILY_PRODUCTS_SQL = """
SELECT date, count(DISTINCT product_id) AS distinct_products FROM order_bills
GROUP BY date ORDER BY distinct_products DESC, date
"""

AVG_REVENUE_SQL = """
SELECT avg(p.price * o.num_pieces_sold) AS avg_revenue
FROM order_bills o JOIN products p ON o.product_id = p.product_id
"""

QUOTA_SHARE_SQL = """
SELECT o.seller_id,
       avg(CASE WHEN s.daily_target <> 0 THEN o.num_pieces_sold / s.daily_target END)
         AS avg_quota_share
FROM order_bills o JOIN sellers s ON o.seller_id = s.seller_id
GROUP BY o.seller_id
"""

_SELLER_RANKS_BASE = """
WITH totals AS (
  SELECT product_id, seller_id, sum(num_pieces_sold) AS pieces FROM order_bills
  WHERE product_id IS NOT NULL AND seller_id IS NOT NULL AND num_pieces_sold IS NOT NULL
  GROUP BY product_id, seller_id),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY product_id ORDER BY pieces DESC) AS rd,
            dense_rank() OVER (PARTITION BY product_id ORDER BY pieces ASC) AS ra
  FROM totals)
SELECT a.product_id, a.seller_id AS sec_most_seller_id, b.seller_id AS least_seller_id
FROM ranked a JOIN ranked b ON a.product_id = b.product_id AND a.rd = 2 AND b.ra = 1
"""

SELLER_RANKS_SQL = _SELLER_RANKS_BASE + " WHERE a.seller_id <> b.seller_id"

SELLER_RANKS_FOR_PRODUCT_0_SQL = _SELLER_RANKS_BASE + " WHERE a.product_id = 0"

CONDITIONAL_HASH_SQL = """
SELECT order_id,
       CASE WHEN bill_raw_text IS NULL THEN NULL
            WHEN order_id % 2 = 0 THEN
              list_reduce(list_concat([bill_raw_text],
                                      list_transform(range(length(bill_raw_text)
                                        - length(replace(bill_raw_text, 'A', ''))), lambda x: '')),
                          lambda acc, x: md5(acc))
            ELSE sha256(bill_raw_text) END AS hashed_bill
FROM order_bills
"""

DUPLICATE_BILLS_SQL = f"""
SELECT hashed_bill, count(*) AS count FROM ({CONDITIONAL_HASH_SQL})
WHERE hashed_bill IS NOT NULL GROUP BY hashed_bill HAVING count(*) > 1
"""
DAILY_TARGET_ATTAINMENT_SQL = """
WITH o AS (SELECT * FROM order_bills QUALIFY row_number() OVER (PARTITION BY order_id) = 1)
SELECT o.seller_id, o.date, sum(o.num_pieces_sold) AS pieces, s.daily_target,
       CAST(sum(o.num_pieces_sold) AS DOUBLE) / nullif(s.daily_target, 0) AS attainment
FROM o JOIN sellers s ON o.seller_id = s.seller_id
GROUP BY o.seller_id, o.date, s.daily_target
"""
REVENUE_STATEMENT_SQL = """
WITH once AS (SELECT DISTINCT ON (order_id) * FROM order_bills),
priced AS (
    SELECT o.date, o.seller_id, p.price * o.num_pieces_sold AS revenue FROM once o LEFT JOIN products p USING (product_id)
), daily AS (
    SELECT date, seller_id, count(*) AS orders, count(*) - count(revenue) AS unpriced, coalesce(sum(revenue), 0) AS revenue
    FROM priced GROUP BY 1, 2
)
SELECT date, d.seller_id, seller_name, orders, unpriced, revenue,
       sum(revenue) OVER (PARTITION BY d.seller_id ORDER BY date)
FROM daily d LEFT JOIN sellers s ON d.seller_id = s.seller_id
"""
