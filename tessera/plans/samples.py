"""Small tabular analyses: candy tallies, people, blog authors, zip populations, episodes.

Each function takes a DataFrame with the columns it names and returns a lazy DataFrame.

* candy tallies: ``(state, color, count)``
* people: ``(name, age)``
* blog authors: ``(Id, First, Last, Hits)``
* zip areas: ``(zip, state, pop)``
* episodes: ``(season, rating)`` with the season written as text
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k
from tessera.operators.sets import require_same_rows
from tessera.sources.catalog import query_through_view


def candy_counts(candy: DataFrame, state: int | None = None) -> DataFrame:
    """Tally rows with a non-NULL count per (state, color), optionally for one state."""
    rows = candy if state is None else candy.where(F.col("state") == state)
    return (
        rows.groupBy("state", "color")
        .agg(F.count("count").alias("total"))
        .orderBy(F.col("total").desc())
    )


def candy_stats(candy: DataFrame, states: Sequence[int] | None = None) -> DataFrame:
    """Min, max, mean and number of non-NULL counts per (state, color), by ascending mean."""
    rows = candy if states is None else candy.where(F.col("state").isin(list(states)))
    return (
        rows.groupBy("state", "color")
        .agg(
            F.min("count").alias("min_count"),
            F.max("count").alias("max_count"),
            F.avg("count").alias("avg_count"),
            F.count("count").alias("total"),
        )
        .orderBy(F.col("avg_count").asc())
    )


def mean_age(people: DataFrame) -> DataFrame:
    """Mean of non-NULL ages per name."""
    return people.groupBy("name").agg(F.avg("age").alias("avg_age"))


def enrich_blogs(blogs: DataFrame, big_hits: int = 10000) -> DataFrame:
    """Doubled hits, a big-hitter flag and a ``First + Last + Id`` label, newest id first."""
    return blogs.select(
        "Id",
        "First",
        "Last",
        "Hits",
        (F.col("Hits") * 2).alias("double_hits"),
        (F.col("Hits") > big_hits).alias("big_hitters"),
        F.concat("First", "Last", F.col("Id").cast("string")).alias("authors_id"),
    ).orderBy(F.col("Id").desc())


def populous_zips(zips: DataFrame, threshold: int = 10000) -> DataFrame:
    """Zip areas with population strictly above ``threshold`` (DataFrame form)."""
    return zips.where(F.col("pop") > threshold).select("zip", "state", "pop")


def populous_zips_sql(zips: DataFrame, threshold: int = 10000) -> DataFrame:
    """The same answer through SQL on a temporary view."""
    return query_through_view(
        zips, f"SELECT zip, state, pop FROM {{view}} WHERE pop > {int(threshold)}", "zip_areas"
    )


def populous_zips_checked(zips: DataFrame, threshold: int = 10000) -> DataFrame:
    """Populous zip areas, answered in both forms; fails if the two differ."""
    answer = populous_zips(zips, threshold)
    require_same_rows({"DataFrame": answer, "SQL": populous_zips_sql(zips, threshold)})
    return answer


def state_population(zips: DataFrame, state: int = 0) -> DataFrame:
    """One row: the state and its total population (NULL when it has no rows)."""
    return zips.where(F.col("state") == state).agg(
        F.lit(state).cast("int").alias("state"), F.sum("pop").cast("bigint").alias("population")
    )


def top_states(zips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most populous states (ties: state ascending)."""
    per_state = zips.groupBy("state").agg(F.sum("pop").cast("bigint").alias("population"))
    return top_k(
        per_state, [F.col("population").desc_nulls_last(), F.col("state").asc()], k
    )


def season_ratings(episodes: DataFrame) -> DataFrame:
    """Mean rating per season text, with the season read as a number, in numeric order."""
    return (
        episodes.groupBy("season")
        .agg(F.avg("rating").alias("avg_rating"))
        .select(F.col("season").try_cast("int").alias("season"), "avg_rating")
        .orderBy(F.col("season").asc_nulls_first())
    )
