"""Which products bring in most of the revenue, from order and catalogue tables stored for joins.

Inputs: ``order_bills(order_id, product_id, num_pieces_sold, ...)``, in which copies of an order repeat
its ``order_id``, and ``products(product_id, product_name, price)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.running import with_total_below
from tessera.session import fresh_path
from tessera.sources import catalog
from tessera.sources.readers import read_source
from tessera.sources.writers import stored, write_bucketed

DATABASE = "sales_store"
BUCKETS = 64


def store_by_product(orders: DataFrame, products: DataFrame, database: str = DATABASE, buckets: int = BUCKETS) -> tuple[str, str]:
    """Store orders without copies and the catalogue, both bucketed by ``product_id``.

    Returns the two table names.  At ``buckets`` buckets a join of them on ``product_id`` needs no
    shuffle; choose the number so that a bucket suits one task.
    """
    spark = orders.sparkSession
    catalog.ensure_database(spark, database, fresh_path(spark, "sales", "database"))
    once = orders.dropDuplicates(["order_id"])
    return (
        write_bucketed(once, f"{database}.orders", "product_id", buckets),
        write_bucketed(products, f"{database}.products", "product_id", buckets),
    )


def product_pareto(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's orders, pieces and revenue, and the share of all revenue down to it.

    The share is that of all products with this revenue or more.  Orders are added up per product
    before they meet the catalogue.
    """
    spark = orders.sparkSession
    sold = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("num_pieces_sold").alias("pieces")
    )
    # Read file by file: by bucket, one task would have to read all orders of the best-selling product.
    with catalog.session_conf(spark, "spark.sql.sources.bucketing.enabled", "false"):
        sold = stored(sold, fresh_path(spark, "sales", "sold"))
    none = F.lit(0).cast("long")
    price = F.nanvl("price", F.lit(None).cast("double"))
    every = products.join(sold, "product_id", "left").select(
        "product_id", "product_name", F.coalesce("orders", none).alias("orders"), F.coalesce("pieces", none).alias("pieces"), price.alias("price")
    ).withColumn("revenue", F.col("price") * F.col("pieces")).drop("price")
    every = stored(every, fresh_path(spark, "sales", "revenue"))
    total = every.agg(F.sum("revenue")).first()[0] or 0.0
    share = F.when(F.lit(total) != 0, 1 - F.col("below") / F.lit(total))
    return with_total_below(every, "revenue", "revenue", "below").withColumn("revenue_share_to_here", share).drop("below")


# --- jobs over a folder of source tables -----------------------------------------------------


def sales_product_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, products = store_by_product(read_source(spark, source_dir, "order_bills"), read_source(spark, source_dir, "products"))
    return product_pareto(spark.table(orders), spark.table(products))


# --- checking SQL (DuckDB dialect) -----------------------------------------------------------

PRODUCT_PARETO_SQL = """
WITH once AS (SELECT order_id, min(product_id) AS product_id, min(num_pieces_sold) AS n FROM order_bills GROUP BY order_id),
sold AS (SELECT product_id, count(*) AS orders, CAST(coalesce(sum(n), 0) AS BIGINT) AS pieces FROM once GROUP BY product_id),
every AS (
    SELECT p.product_id, product_name, coalesce(orders, 0) AS orders, coalesce(pieces, 0) AS pieces,
           CASE WHEN NOT isnan(price) THEN price * coalesce(pieces, 0) END AS revenue
    FROM products p LEFT JOIN sold s ON s.product_id = p.product_id
)
SELECT *, CASE WHEN revenue IS NOT NULL
               THEN sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST) / nullif(sum(revenue) OVER (), 0) END FROM every
"""
