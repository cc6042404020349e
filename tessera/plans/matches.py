"""Football results stored as ``::``-separated text lines.

Input: ``match_lines(value)`` with fields ``id::season::round::home::away::home_goals::
away_goals::date::timestamp``.  Fields stay text exactly as written (only the trailing
timestamp is trimmed); goals are read as integers only where a report sums them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import parse_date, split_at
from tessera.operators.ranking import top_k
from tessera.sources.readers import read_delimited, read_source

MATCH_FIELDS = (
    "id", "season", "round", "home_team", "away_team", "home_goals", "away_goals", "date",
    "timestamp",
)
DEFAULT_TEAM = "Real Oviedo"
DEFAULT_TEAMS = ("Real Oviedo", "Sporting de Gijon")


def parse_matches(lines: DataFrame) -> DataFrame:
    """All nine fields as text; a field missing from a short line is NULL."""
    return read_delimited(lines, "::", MATCH_FIELDS).withColumn("timestamp", F.trim("timestamp"))


def results(matches: DataFrame) -> DataFrame:
    """Season, round, teams and goals, as written."""
    return matches.select("season", "round", "home_team", "home_goals", "away_goals", "away_team")


def best_away_season(matches: DataFrame, team: str = DEFAULT_TEAM) -> DataFrame:
    """The season in which ``team`` scored most goals away (ties: earliest season)."""
    per_season = (
        matches.where(F.col("away_team") == team)
        .groupBy("season")
        .agg(F.sum(F.col("away_goals").try_cast("int")).cast("bigint").alias("goals"))
    )
    best = top_k(per_season, [F.col("goals").desc_nulls_last(), F.col("season").asc()], 1)
    return best.select("goals", "season")


def seasons_played(matches: DataFrame, teams: Sequence[str] = DEFAULT_TEAMS) -> DataFrame:
    """Distinct seasons in which each listed team played at home or away (0 if never)."""
    spark = matches.sparkSession
    appearances = matches.select(
        "season", F.explode(F.array("home_team", "away_team")).alias("team")
    ).where(F.col("team").isin(list(teams)))
    counts = appearances.groupBy("team").agg(F.count_distinct("season").alias("seasons"))
    wanted = spark.createDataFrame([(t,) for t in teams], "team string")
    return wanted.join(counts, "team", "left").select(
        "team", F.coalesce("seasons", F.lit(0)).cast("bigint").alias("seasons")
    )


def played_matches(lines: DataFrame) -> DataFrame:
    """Matches with a season, both teams and both goals: fields without edge spaces, copies once."""
    fields = lines.select(F.transform(split_at("value", "::"), lambda f: F.trim(f)).alias("fields")).distinct()
    named = fields.select(*[F.get("fields", i).alias(c) for i, c in enumerate(MATCH_FIELDS)])
    digits = F.col("home_goals").rlike("^[0-9]+$") & F.col("away_goals").rlike("^[0-9]+$")
    named_sides = (F.col("season") != "") & (F.col("home_team") != "") & (F.col("away_team") != "")
    return named.where(digits & named_sides).withColumns(
        {c: F.col(c).try_cast("bigint") for c in ("home_goals", "away_goals")}
    )


def league_table(matches: DataFrame, win_points: int = 3) -> DataFrame:
    """Every season's final table; teams equal in points, goal difference and goals share a place."""
    sides = matches.select("season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_goals").alias("own"), F.col("away_goals").alias("other")),
        F.struct(F.col("away_team").alias("team"), F.col("away_goals").alias("own"), F.col("home_goals").alias("other")),
    )))
    table = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("own") > F.col("other")).alias("won"),
        F.count_if(F.col("own") == F.col("other")).alias("drawn"),
        F.count_if(F.col("own") < F.col("other")).alias("lost"),
        F.sum("own").alias("goals_for"),
        F.sum("other").alias("goals_against"),
    ).withColumn("points", F.col("won") * win_points + F.col("drawn"))
    better = Window.partitionBy("season").orderBy(
        F.desc("points"), (F.col("goals_for") - F.col("goals_against")).desc(), F.desc("goals_for")
    )
    return table.select(
        "season", "team", F.rank().over(better).alias("position"), "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "points",
    )


def unbeaten_runs(matches: DataFrame) -> DataFrame:
    """Every team's longest run of match days without a defeat; the earliest of equally long ones.

    Matches without a real ``dd/MM/yyyy`` date are left out.  Matches are first combined per team and
    day, so the window over a team's days stays as short as the calendar.
    """
    day = F.when(F.col("date").rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), parse_date("date", "dd/MM/yyyy"))
    ahead = F.col("home_goals") - F.col("away_goals")
    own_rival = F.col("home_team") == F.col("away_team")  # such a match is one match, won and lost by the same team
    sides = matches.select(day.alias("day"), F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.lit(1).alias("n"), ((ahead < 0) | (own_rival & (ahead != 0))).alias("lost")),
        F.struct(F.col("away_team").alias("team"), F.when(own_rival, 0).otherwise(1).alias("n"), (ahead > 0).alias("lost")),
    ))).where(F.col("day").isNotNull())
    days = sides.groupBy("team", "day").agg(F.sum("n").alias("n"), F.bool_or("lost").alias("lost"))
    so_far = Window.partitionBy("team").orderBy("day")
    runs = days.withColumn("defeats", F.count_if("lost").over(so_far)).where(~F.col("lost")).groupBy("team", "defeats").agg(
        F.sum("n").alias("matches"), F.min("day").alias("first_date"), F.max("day").alias("last_date")
    )
    best = F.max_by(F.struct("matches", "first_date", "last_date"), F.struct("matches", -F.unix_date("first_date")))
    return runs.groupBy("team").agg(best.alias("run")).select("team", "run.*")


# --- jobs over a folder of source tables -----------------------------------------------------


def _matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_matches(read_source(spark, source_dir, "match_lines"))


def match_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(_matches(spark, source_dir))


def match_best_away_season(
    spark: SparkSession, source_dir: str, team: str = DEFAULT_TEAM
) -> DataFrame:
    return best_away_season(_matches(spark, source_dir), team)


def match_league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return league_table(played_matches(read_source(spark, source_dir, "match_lines")))


def match_unbeaten_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return unbeaten_runs(played_matches(read_source(spark, source_dir, "match_lines")))


def match_seasons_played(
    spark: SparkSession, source_dir: str, teams: Sequence[str] = DEFAULT_TEAMS
) -> DataFrame:
    return seasons_played(_matches(spark, source_dir), teams)


# --- checking SQL (DuckDB dialect) -----------------------------------------------------------

_PARTS = "string_split(value, '::')"
RESULTS_SQL = f"""
SELECT {_PARTS}[2] AS season, {_PARTS}[3] AS round, {_PARTS}[4] AS home_team,
       {_PARTS}[6] AS home_goals, {_PARTS}[7] AS away_goals, {_PARTS}[5] AS away_team
FROM match_lines
"""
BEST_AWAY_SEASON_SQL = f"""
SELECT CAST(sum(TRY_CAST(away_goals AS INTEGER)) AS BIGINT) AS goals, season
FROM ({RESULTS_SQL}) WHERE away_team = 'Real Oviedo'
GROUP BY season ORDER BY goals DESC NULLS LAST, season LIMIT 1
"""
SEASONS_PLAYED_SQL = f"""
SELECT t.team, count(DISTINCT m.season) AS seasons
FROM (VALUES ('Real Oviedo'), ('Sporting de Gijon')) t(team)
LEFT JOIN ({RESULTS_SQL}) m ON m.home_team = t.team OR m.away_team = t.team
GROUP BY t.team
"""
UNBEATEN_RUNS_SQL = """
WITH fields AS (
    SELECT DISTINCT list_transform(string_split(value, '::'), lambda x: trim(x, ' ')) AS f FROM match_lines
), played AS (
    SELECT f[4] AS home, f[5] AS away, CAST(f[6] AS BIGINT) AS hg, CAST(f[7] AS BIGINT) AS ag,
           CAST(try_strptime(f[8], '%d/%m/%Y') AS DATE) AS day FROM fields
    WHERE f[2] <> '' AND f[4] <> '' AND f[5] <> '' AND regexp_full_match(f[8], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND regexp_full_match(f[6], '[0-9]+') AND regexp_full_match(f[7], '[0-9]+')
), days AS (
    SELECT team, day, count(*) AS n, bool_or(lost) AS lost
    FROM (SELECT home AS team, day, hg < ag AS lost FROM played UNION ALL SELECT away, day, ag < hg FROM played)
    WHERE day IS NOT NULL GROUP BY team, day
), runs AS (
    SELECT team, CAST(sum(n) AS BIGINT) AS matches, min(day) AS first_date, max(day) AS last_date
    FROM (SELECT *, count(*) FILTER (lost) OVER (PARTITION BY team ORDER BY day) AS defeats FROM days)
    WHERE NOT lost GROUP BY team, defeats
)
SELECT team, matches, first_date, last_date FROM runs
QUALIFY row_number() OVER (PARTITION BY team ORDER BY matches DESC, first_date) = 1
"""
LEAGUE_TABLE_SQL = """
WITH fields AS (
    SELECT DISTINCT list_transform(string_split(value, '::'), lambda x: trim(x, ' ')) AS f FROM match_lines
), played AS (
    SELECT f[2] AS season, f[4] AS home, f[5] AS away, CAST(f[6] AS BIGINT) AS hg, CAST(f[7] AS BIGINT) AS ag FROM fields
    WHERE f[2] <> '' AND f[4] <> '' AND f[5] <> ''
      AND regexp_full_match(f[6], '[0-9]+') AND regexp_full_match(f[7], '[0-9]+')
), sides AS (
    SELECT season, home AS team, hg AS own, ag AS other FROM played
    UNION ALL SELECT season, away, ag, hg FROM played
), tables AS (
    SELECT season, team, count(*) AS played, count(*) FILTER (own > other) AS won, count(*) FILTER (own = other) AS drawn,
           count(*) FILTER (own < other) AS lost, CAST(sum(own) AS BIGINT) AS gf, CAST(sum(other) AS BIGINT) AS ga,
           3 * won + drawn AS points
    FROM sides GROUP BY season, team
)
SELECT season, team, rank() OVER (PARTITION BY season ORDER BY points DESC, gf - ga DESC, gf DESC) AS position,
       played, won, drawn, lost, gf, ga, points
FROM tables
"""
