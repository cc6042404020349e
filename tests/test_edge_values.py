"""Values at the edges: tiny prices, ties in rounding, impossible dates, tables of many files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import percent_of
from tessera.plans import access_logs, sales
from tessera.session import fresh_path
from tessera.streaming import word_count


def test_prices_below_a_cent_count(spark):
    orders = spark.createDataFrame([(1, 100)], "product_id long, num_pieces_sold int")
    products = spark.createDataFrame([(1, 0.004)], "product_id long, price double")
    assert sales.average_revenue(orders, products).first()[0] == 0.4


def test_percentages_round_halves_up(spark):
    assert spark.range(1).select(percent_of(F.lit(23), F.lit(160))).first()[0] == 14.38


def test_impossible_file_day_has_no_lag(spark):
    rows = [("logs/web1/access-20231399.log", "h", dt.datetime(2023, 1, 1), True)]
    parsed = spark.createDataFrame(rows, "file_name string, host string, ts timestamp, is_valid boolean")
    assert [tuple(r) for r in access_logs.filing_lag(parsed).collect()] == [("web1", None, 1)]


@pytest.mark.parametrize("job", [word_count.text_word_count_stream, word_count.text_window_word_count_stream])
def test_streams_read_every_file_of_the_table(spark, job):
    folder = fresh_path(spark, "streams", "many")
    lines = spark.range(40).select(
        F.lit("f").alias("file_name"), F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("received_at"),
        F.lit("one two").alias("value"),
    )
    lines.repartition(4).write.parquet(f"{folder}/text_lines.parquet")
    assert job(spark, folder).agg(F.sum("count")).first()[0] == 80
