"""What yearly flight summaries say about routes: which countries are hubs, and next year's traffic.

A route is a year's traffic from one country to another.  Where deliveries state different counts
for it, the largest holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.flights import lay_out_files, merge_formats, read_csv_summaries, read_json_summaries
from tessera.session import fresh_path
from tessera.sources.readers import read_source
from tessera.sources.writers import stored

ROUTE = ["ORIGIN_COUNTRY_NAME", "DEST_COUNTRY_NAME"]
STEPS = 6  # steps along the routes between two looks at how much the scores still change
NEWEST_SHARES = tuple(k / 10 for k in range(1, 11))  # tried for the share of the newest year in a forecast


def route_traffic(summaries: DataFrame) -> DataFrame:
    """One row per year and route with traffic: ``year``, both countries, ``traffic``."""
    flown = summaries.where((F.col("count") > 0) & F.col("year").isNotNull())
    return flown.groupBy("year", *ROUTE).agg(F.max("count").alias("traffic"))


def hub_scores(traffic: DataFrame, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """Score every country of a year by the scores of the countries whose traffic arrives there.

    A country hands ``damping`` of its score on along its routes, in proportion to their traffic, or
    to all countries alike if no route leaves it.  The rest is dealt out evenly.  A year's scores sum
    to 1, and each is within about ``precision`` of its exact value.

    What countries without departures hand on is the same for all, so it only scales the scores:
    they are found without it and scaled to 1 at the end.

    Scores and routes meet by sorting both: there are many joins, and broadcasting the scores for each
    would take them through the driver every time.
    """
    spark = traffic.sparkSession
    origin, dest = ROUTE
    leaving = F.sum("traffic").over(Window.partitionBy("year", origin))
    routes = traffic.select("year", F.col(origin).alias("country"), F.col(dest).alias("to"), (F.col("traffic") / leaving).alias("share"))
    routes = stored(routes, fresh_path(spark, "flights", "routes"))
    countries = routes.select("year", "country").union(routes.select("year", "to")).distinct()
    sizes = countries.groupBy("year").agg(F.count("*").alias("countries"))
    base = countries.join(F.broadcast(sizes), "year").select("year", "country", (1 / F.col("countries")).alias("score"))
    base = stored(base, fresh_path(spark, "flights", "countries"))
    scores = base.withColumn("score", F.col("score") / (1 - damping))
    while True:
        new = scores
        for _ in range(STEPS):
            arriving = routes.join(new.hint("merge"), ["year", "country"]).select("year", F.col("to").alias("country"), damping * F.col("share") * F.col("score"))
            new = base.union(arriving).groupBy("year", "country").agg(F.sum("score").alias("score"))
        moved = new.join(scores.withColumnRenamed("score", "before").hint("merge"), ["year", "country"])
        scores = stored(moved, fresh_path(spark, "flights", "scores"))
        change = scores.groupBy("year").agg((F.sum(F.abs(F.col("score") - F.col("before"))) * F.count("*")).alias("change"))
        # All later changes together are at most this part of the last one; no score is below 1 / countries.
        later = damping**STEPS / (1 - damping**STEPS)
        scores = scores.drop("before")
        if (change.agg(F.max("change")).first()[0] or 0.0) * later <= precision:
            break
    totals = scores.groupBy("year").agg(F.sum("score").alias("total"))
    return scores.join(F.broadcast(totals), "year").select("year", "country", (F.col("score") / F.col("total")).alias("score"))


def _level(share: float) -> Column:
    """The mean logarithm of ``past`` traffic, each year counting ``1 - share`` times the year after it."""
    weight = lambda p: F.pow(F.lit(1 - share), F.col("year") - p["year"])
    total = lambda each: F.aggregate("past", F.lit(0.0), lambda s, p: s + each(p))
    return total(lambda p: p["log"] * weight(p)) / total(weight)


def forecast_routes(traffic: DataFrame) -> DataFrame:
    """Forecast each route's traffic for the latest year known and the year after it.

    A forecast is a weighted mean of the route's earlier years, on a logarithmic scale.  How fast the
    weight of older years falls is chosen for each forecast year: the choice that would have
    forecast the years before it best, over all routes.  ``actual`` is NULL where there is no traffic.
    """
    by_year = Window.partitionBy(*ROUTE).orderBy("year")
    so_far = by_year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    past = F.collect_list(F.struct("year", F.log("traffic").alias("log"))).over(so_far)
    levels = traffic.withColumn("past", past).withColumn("levels", F.array(*[_level(s) for s in NEWEST_SHARES])).drop("past")
    levels = stored(levels, fresh_path(traffic.sparkSession, "flights", "levels"))
    latest = levels.agg(F.max("year")).first()[0]
    if latest is None:
        latest = 0
    missed = levels.withColumn("before", F.lag("levels").over(by_year)).where("before IS NOT NULL")
    misses = [F.avg(F.abs(F.log("traffic") - F.col("before")[k])) for k in range(len(NEWEST_SHARES))]
    found = []
    for year in (latest, latest + 1):
        tried = missed.where(F.col("year") < year).agg(*misses).first()
        best = min(range(len(tried)), key=lambda k: (tried[k] is None, tried[k] or 0.0))
        known = levels.where(F.col("year") < year).groupBy(*ROUTE).agg(F.max_by(F.col("levels")[best], "year").alias("level"))
        actual = levels.where(F.col("year") == year).select(*ROUTE, F.col("traffic").alias("actual"))
        found.append(
            known.join(actual, ROUTE, "left").select(*ROUTE, F.lit(year).cast("int").alias("year"), F.exp("level").alias("forecast"), "actual")
        )
    return found[0].union(found[1])


# --- jobs over a folder of source tables -----------------------------------------------------


def _traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    files = lay_out_files(read_source(spark, source_dir, "flight_summaries"), fresh_path(spark, "flights", "deliveries"))
    return route_traffic(merge_formats(read_csv_summaries(spark, files), read_json_summaries(spark, files)))


def flights_hub_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return hub_scores(_traffic(spark, source_dir))


def flights_route_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_routes(_traffic(spark, source_dir))
