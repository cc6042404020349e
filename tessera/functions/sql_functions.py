"""Session SQL functions, so SQL users can call the library's expressions by name.

The functions are SQL-bodied (``CREATE TEMPORARY FUNCTION ... RETURN expr``): Spark inlines
their bodies into the plan, so they run in the JVM like any built-in expression and need no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

BILL_HASH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(order_id BIGINT, bill STRING) RETURNS STRING
RETURN CASE WHEN bill IS NULL OR order_id IS NULL THEN NULL
            WHEN order_id % 2 = 0 THEN
              aggregate(array_repeat(0, length(bill) - length(replace(bill, 'A', ''))),
                        bill, (acc, x) -> md5(acc))
            ELSE sha2(bill, 256) END
"""


def register_bill_hash(spark: SparkSession, name: str = "bill_hash") -> str:
    """Register the conditional bill hash (see ``columns.conditional_hash``) as ``name``."""
    spark.sql(BILL_HASH_SQL.format(name=name))
    return name
