"""Census analytics: clean a ``;``-separated resident extract, then total, pivot and share it.

Input: ``census_lines(value)``, the raw text of one or more extract files, each starting with
the header line below.  A data line has twelve fields: district code and name, neighbourhood
code-in-district and name, neighbourhood code, section code-in-district and section code, age,
and four resident counts (national men, national women, foreign men, foreign women).  Names
are quoted and right-padded; a zero count is written blank (empty or ``""``).

:func:`clean_census` is the single parser every analysis builds on.  It uses Spark's CSV
parser on the column (``from_csv``), so quoting follows the CSV rules, and it returns the
accepted rows and the rejected lines separately.  All analyses are partial/final aggregates;
the window total is computed over per-section partial sums so that a neighbourhood with a
huge share of rows never puts all of its rows into one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import count_or_zero, percent_of, strict_int
from tessera.operators.aggregates import group_sums, pivot_on
from tessera.operators.joins import join_group_total
from tessera.session import output_path
from tessera.sources.catalog import query_through_view
from tessera.sources.readers import parse_csv_column, read_parquet, read_source
from tessera.sources.writers import write_parquet

# The header line that starts every extract file.
CENSUS_HEADER = (
    '"COD_DISTRITO";"DESC_DISTRITO";"COD_DIST_BARRIO";"DESC_BARRIO";"COD_BARRIO";'
    '"COD_DIST_SECCION";"COD_SECCION";"COD_EDAD_INT";"EspanolesHombres";"EspanolesMujeres";'
    '"ExtranjerosHombres";"ExtranjerosMujeres"'
)

NAME_COLUMNS = ("desc_distrito", "desc_barrio")
COUNT_COLUMNS = ("espanoleshombres", "espanolesmujeres", "extranjeroshombres", "extranjerosmujeres")
CENSUS_COLUMNS = (
    "cod_distrito", "desc_distrito", "cod_dist_barrio", "desc_barrio", "cod_barrio",
    "cod_dist_seccion", "cod_seccion", "cod_edad_int",
    *COUNT_COLUMNS,
)
CENSUS_SCHEMA = ", ".join(
    f"{c} {'string' if c in NAME_COLUMNS else 'int'}" for c in CENSUS_COLUMNS
)

# Districts of the age pivot and of the selected-district reports (names as written).
PIVOT_DISTRICTS = ("BARAJAS", "CENTRO", "RETIRO")
SELECTED_DISTRICTS = ("CENTRO", "LATINA", "CHAMARTIN", "TETUAN", "VICALVARO", "BARAJAS")

_TEXT_SCHEMA = ", ".join(f"{c} string" for c in CENSUS_COLUMNS) + ", __corrupt string"


def _data_lines(lines: DataFrame, header: str = CENSUS_HEADER) -> DataFrame:
    return lines.where(F.col("value") != header)


def split_census(lines: DataFrame, header: str = CENSUS_HEADER) -> DataFrame:
    """Non-header lines split at ``;`` outside quotes, quotes removed, all fields as text.

    Adds ``__line`` (the raw text) and ``__shape_ok`` (exactly twelve fields).  Blank fields
    (empty or ``""``) read as NULL.
    """
    data = _data_lines(lines, header).withColumn("__line", F.col("value"))
    parsed = parse_csv_column(
        data, _TEXT_SCHEMA, corrupt_column="__corrupt", keep=["__line"], sep=";"
    )
    return parsed.select(
        "__line",
        *CENSUS_COLUMNS,
        F.col("__corrupt").isNull().alias("__shape_ok"),
    )


def type_census_fields(split: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed census columns plus ``__ok`` (the line is accepted); ``keep`` columns pass through."""
    exprs: dict[str, Column] = {}
    for c in CENSUS_COLUMNS:
        if c in NAME_COLUMNS:
            exprs[c] = F.trim(F.coalesce(F.col(c), F.lit("")))  # a blank name is empty, however it is written
        elif c in COUNT_COLUMNS:
            exprs[c] = count_or_zero(c)
        else:
            exprs[c] = strict_int(c)
    ok = F.col("__shape_ok")
    for c in CENSUS_COLUMNS:
        if c not in NAME_COLUMNS:
            ok = ok & exprs[c].isNotNull()
    return split.select(
        "__line", *[v.alias(k) for k, v in exprs.items()], ok.alias("__ok"), *keep
    )


def clean_census(lines: DataFrame, header: str = CENSUS_HEADER) -> tuple[DataFrame, DataFrame]:
    """``(clean rows, rejected lines)`` from raw census lines.

    Clean rows have the twelve typed columns: trimmed names (spaces only), integer codes and
    counts with blanks read as 0.  A line with other than twelve fields, or a code, age or
    count that is not an integer, goes to the rejects as ``value``.
    """
    typed = type_census_fields(split_census(lines, header))
    clean = typed.where(F.col("__ok")).select(*CENSUS_COLUMNS)
    rejects = typed.where(~F.col("__ok")).select(F.col("__line").alias("value"))
    return clean, rejects


def ingest_census(lines: DataFrame, folder: str) -> DataFrame:
    """Write clean rows to ``folder/clean`` and rejects to ``folder/rejects`` (both Parquet,
    replacing earlier output) and return the clean table read back."""
    clean, rejects = clean_census(lines)
    write_parquet(clean, f"{folder}/clean")
    write_parquet(rejects, f"{folder}/rejects")
    return read_parquet(lines.sparkSession, f"{folder}/clean")


# Twelve ';'-separated fields: codes and age as digits, names optionally quoted and padded,
# counts as digits, empty, or "" (each field may carry surrounding quotes).
CENSUS_LINE_PATTERN = (
    r'^"?([0-9]+)"?;"?([^";]*)"?;"?([0-9]+)"?;"?([^";]*)"?;"?([0-9]+)"?;"?([0-9]+)"?;'
    r'"?([0-9]+)"?;"?([0-9]+)"?;"?([0-9]*)"?;"?([0-9]*)"?;"?([0-9]*)"?;"?([0-9]*)"?$'
)


def parse_census_regex(
    lines: DataFrame, pattern: str = CENSUS_LINE_PATTERN, header: str = CENSUS_HEADER
) -> DataFrame:
    """Parse each non-header line with one twelve-group pattern, as a regex table reader would.

    Matching lines give the same values as :func:`clean_census`; other lines are kept with
    every column NULL.  Captured fields cannot contain ``;``, so the line is rewritten once
    into its fields joined by ``;`` and split, instead of running the pattern per column.
    """
    value = F.col("value")
    fields = F.split(
        F.regexp_replace(value, pattern, ";".join(f"${i}" for i in range(1, 13))), ";", -1
    )
    staged = _data_lines(lines, header).select(
        value.rlike(pattern).alias("__m"), fields.alias("__f")
    )
    out = []
    for i, c in enumerate(CENSUS_COLUMNS):
        raw = F.get(F.col("__f"), i)
        if c in NAME_COLUMNS:
            v = F.trim(raw)
        elif c in COUNT_COLUMNS:
            v = count_or_zero(raw)
        else:
            v = strict_int(raw)
        out.append(F.when(F.col("__m"), v).alias(c))
    return staged.select(*out)


# --- analyses over clean rows ----------------------------------------------------------------


def neighbourhoods(clean: DataFrame) -> DataFrame:
    """Distinct neighbourhood names."""
    return clean.select("desc_barrio").distinct()


def neighbourhood_count_sql(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL neighbourhood names counted through SQL on a temporary view."""
    return query_through_view(
        clean, "SELECT count(DISTINCT desc_barrio) AS n_barrios FROM {view}", "census_clean"
    )


def annotate(clean: DataFrame) -> DataFrame:
    """Every row plus ``longitud``, the district name's length in code points."""
    return clean.withColumn("longitud", F.length("desc_distrito"))


def totals(clean: DataFrame, descending: bool = False) -> DataFrame:
    """The four counts summed per (district, neighbourhood).

    Ordered by foreign women then foreign men, ascending unless ``descending``.
    """
    out = group_sums(clean, NAME_COLUMNS, COUNT_COLUMNS)
    order = [F.col("extranjerosmujeres"), F.col("extranjeroshombres")]
    return out.orderBy(*[c.desc() if descending else c.asc() for c in order])


def total_by_join(clean: DataFrame) -> DataFrame:
    """Each row's national-men count beside its (district, neighbourhood) total.

    The totals have one row per neighbourhood and are joined back NULL-safely, so every
    input row is kept.
    """
    joined = join_group_total(clean, NAME_COLUMNS, "espanoleshombres", "total_espanoleshombres")
    return joined.select(
        "desc_distrito", "desc_barrio", "espanoleshombres", "total_espanoleshombres"
    )


def total_by_window(clean: DataFrame) -> DataFrame:
    """National-men total per neighbourhood via a window over per-section partial sums.

    Rows are first summed per (district, neighbourhood, section); the window then sums those
    partial rows per neighbourhood, and one row per neighbourhood is kept.
    """
    sections = clean.groupBy(*NAME_COLUMNS, "cod_dist_seccion").agg(
        F.sum("espanoleshombres").alias("__part")
    )
    w = Window.partitionBy(*NAME_COLUMNS)
    return (
        sections.select("desc_barrio", "desc_distrito", F.sum("__part").over(w).alias("suma"))
        .distinct()
    )


def age_pivot(
    clean: DataFrame, districts: Sequence[str] = PIVOT_DISTRICTS, measure: str = "avg"
) -> DataFrame:
    """National women per age, one column per listed district (mean by default, or sum).

    Every age present in any district has a row; a district without rows at an age is NULL.
    """
    out = pivot_on(clean, "cod_edad_int", "desc_distrito", districts, "espanolesmujeres", measure)
    return out.orderBy("cod_edad_int")


def age_shares(pivot: DataFrame, districts: Sequence[str] = PIVOT_DISTRICTS) -> DataFrame:
    """Each district column as a percentage of the listed districts' sum (2 decimals)."""
    total = None
    for d in districts:
        total = F.col(d) if total is None else total + F.col(d)
    return pivot.withColumns({f"{d}_PERCENT": percent_of(F.col(d), total) for d in districts})


def selected_totals(clean: DataFrame, districts: Sequence[str] = SELECTED_DISTRICTS) -> DataFrame:
    """The four counts summed per neighbourhood of the listed districts."""
    rows = clean.where(F.col("desc_distrito").isin(list(districts)))
    return group_sums(rows, NAME_COLUMNS, COUNT_COLUMNS)


def selected_stats(table: DataFrame, districts: Sequence[str] = SELECTED_DISTRICTS) -> DataFrame:
    """Max, min, mean and non-NULL count (one measure each) per neighbourhood of the districts.

    On a table partitioned by district the filter prunes whole partition folders.
    """
    rows = table.where(F.col("desc_distrito").isin(list(districts)))
    return (
        rows.groupBy(*NAME_COLUMNS)
        .agg(
            F.max("espanoleshombres").alias("espanoleshombres"),
            F.min("espanolesmujeres").alias("espanolesmujeres"),
            F.avg("extranjeroshombres").alias("extranjeroshombres"),
            F.count("extranjerosmujeres").alias("extranjerosmujeres"),
        )
        .orderBy(*NAME_COLUMNS)
    )


def profile(clean: DataFrame) -> DataFrame:
    """Residents, foreign share, mean and median age per neighbourhood, per district and in all.

    The median is the lowest age that at least half of the residents have not passed.  It comes from
    running sums over the distinct ages of a place, so a place's rows never meet in one task.
    """
    places = ["desc_distrito", "desc_barrio"]
    people, foreign = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    for c in COUNT_COLUMNS:
        people = people + F.col(c)
        if c.startswith("extranjeros"):
            foreign = foreign + F.col(c)
    rows = clean.select(*places, F.col("cod_edad_int").alias("age"), people.alias("people"), foreign.alias("foreigners"))
    age = F.col("age")
    sets = [[*map(F.col, places), age], [F.col(places[0]), age], [age]]
    by_age = rows.groupingSets(sets, *places, "age").agg(
        F.grouping_id().alias("level"), F.sum("people").alias("people"), F.sum("foreigners").alias("foreigners")
    )
    upto = Window.partitionBy("level", *places).orderBy("age")
    all_ages = Window.partitionBy("level", *places)
    reached = 2 * F.sum("people").over(upto) >= F.sum("people").over(all_ages)
    total = F.sum("people")
    return by_age.withColumn("reached", reached).groupBy("level", *places).agg(
        total.alias("residents"),
        F.try_divide(F.sum("foreigners"), total).alias("foreign_share"),
        F.try_divide(F.sum(F.col("people") * age), total).alias("mean_age"),
        F.when(total > 0, F.min(F.when(F.col("reached"), age))).alias("median_age"),
    ).withColumn(
        "level", F.when(F.col("level") == 0, "neighbourhood").when(F.col("level") == 2, "district").otherwise("city")
    )


# --- jobs over a folder of source tables -----------------------------------------------------


def clean_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_census(read_source(spark, source_dir, "census_lines"))[0]


def census_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = read_source(spark, source_dir, "census_lines")
    return ingest_census(lines, output_path(spark, source_dir, "census", "ingest"))


def census_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_census(read_source(spark, source_dir, "census_lines"))[1]


def census_parse_regex(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_census_regex(read_source(spark, source_dir, "census_lines"))


def census_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighbourhoods(clean_rows(spark, source_dir))


def census_neighbourhood_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return neighbourhood_count_sql(clean_rows(spark, source_dir))


def census_annotate(spark: SparkSession, source_dir: str) -> DataFrame:
    return annotate(clean_rows(spark, source_dir))


def census_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile(clean_rows(spark, source_dir))


def census_totals(spark: SparkSession, source_dir: str, descending: bool = False) -> DataFrame:
    return totals(clean_rows(spark, source_dir), descending)


def census_total_by_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_by_join(clean_rows(spark, source_dir))


def census_total_by_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_by_window(clean_rows(spark, source_dir))


def census_age_pivot(spark: SparkSession, source_dir: str, measure: str = "avg") -> DataFrame:
    return age_pivot(clean_rows(spark, source_dir), PIVOT_DISTRICTS, measure)


def census_age_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_shares(age_pivot(clean_rows(spark, source_dir)))


def census_selected_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return selected_totals(clean_rows(spark, source_dir))


# --- checking SQL (DuckDB dialect) -----------------------------------------------------------

_F = r'("[^"]*"|[^;"]*)'
_SPLIT_PATTERN = "^" + ";".join([_F] * 12) + "$"
_NAMES = "[" + ", ".join(f"'{c}'" for c in CENSUS_COLUMNS) + "]"


def _sql_field(c: str) -> str:
    raw = f"regexp_replace(g.{c}, '^\"(.*)\"$', '\\1')"
    if c in NAME_COLUMNS:
        return f"CASE WHEN {raw} = '' THEN NULL ELSE trim({raw}, ' ') END AS {c}"
    if c in COUNT_COLUMNS:
        return (
            f"CASE WHEN {raw} = '' THEN 0 WHEN regexp_full_match({raw}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({raw} AS INTEGER) END AS {c}"
        )
    return f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) END AS {c}"


_header_sql = CENSUS_HEADER.replace("'", "''")

CLEAN_CENSUS_SQL = f"""
SELECT * FROM (
  SELECT {", ".join(_sql_field(c) for c in CENSUS_COLUMNS)}, ok
  FROM (SELECT regexp_full_match(value, '{_SPLIT_PATTERN}') AS ok,
               regexp_extract(value, '{_SPLIT_PATTERN}', {_NAMES}) AS g
        FROM census_lines WHERE value <> '{_header_sql}'))
WHERE ok AND {" AND ".join(f"{c} IS NOT NULL" for c in CENSUS_COLUMNS if c not in NAME_COLUMNS)}
"""

_CLEAN = f"(SELECT {', '.join(CENSUS_COLUMNS)} FROM ({CLEAN_CENSUS_SQL}))"

NEIGHBOURHOODS_SQL = f"SELECT DISTINCT desc_barrio FROM {_CLEAN}"
NEIGHBOURHOOD_COUNT_SQL = f"SELECT count(DISTINCT desc_barrio) AS n_barrios FROM {_CLEAN}"
ANNOTATE_SQL = f"SELECT *, CAST(length(desc_distrito) AS INTEGER) AS longitud FROM {_CLEAN}"
_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in COUNT_COLUMNS)
TOTALS_SQL = f"SELECT desc_distrito, desc_barrio, {_SUMS} FROM {_CLEAN} GROUP BY 1, 2"
TOTAL_BY_JOIN_SQL = f"""
SELECT c.desc_distrito, c.desc_barrio, c.espanoleshombres, t.total AS total_espanoleshombres
FROM {_CLEAN} c JOIN (SELECT desc_distrito, desc_barrio, CAST(sum(espanoleshombres) AS BIGINT) AS total
                      FROM {_CLEAN} GROUP BY 1, 2) t
  ON c.desc_distrito IS NOT DISTINCT FROM t.desc_distrito
 AND c.desc_barrio IS NOT DISTINCT FROM t.desc_barrio
"""
TOTAL_BY_WINDOW_SQL = (
    f"SELECT desc_barrio, desc_distrito, CAST(sum(espanoleshombres) AS BIGINT) AS suma "
    f"FROM {_CLEAN} GROUP BY 1, 2"
)
AGE_PIVOT_SQL = f"""
SELECT cod_edad_int,
       avg(espanolesmujeres) FILTER (WHERE desc_distrito = 'BARAJAS') AS BARAJAS,
       avg(espanolesmujeres) FILTER (WHERE desc_distrito = 'CENTRO') AS CENTRO,
       avg(espanolesmujeres) FILTER (WHERE desc_distrito = 'RETIRO') AS RETIRO
FROM {_CLEAN} GROUP BY cod_edad_int ORDER BY cod_edad_int
"""
AGE_SHARES_SQL = f"""
SELECT *,
  round(100.0 * BARAJAS / nullif(BARAJAS + CENTRO + RETIRO, 0), 2) AS BARAJAS_PERCENT,
  round(100.0 * CENTRO / nullif(BARAJAS + CENTRO + RETIRO, 0), 2) AS CENTRO_PERCENT,
  round(100.0 * RETIRO / nullif(BARAJAS + CENTRO + RETIRO, 0), 2) AS RETIRO_PERCENT
FROM ({AGE_PIVOT_SQL}) ORDER BY cod_edad_int
"""
_SELECTED = ", ".join(f"'{d}'" for d in SELECTED_DISTRICTS)
SELECTED_TOTALS_SQL = (
    f"SELECT desc_distrito, desc_barrio, {_SUMS} FROM {_CLEAN} "
    f"WHERE desc_distrito IN ({_SELECTED}) GROUP BY 1, 2"
)
SELECTED_STATS_SQL = f"""
SELECT desc_distrito, desc_barrio, max(espanoleshombres) AS espanoleshombres,
       min(espanolesmujeres) AS espanolesmujeres, avg(extranjeroshombres) AS extranjeroshombres,
       count(extranjerosmujeres) AS extranjerosmujeres
FROM {_CLEAN} WHERE desc_distrito IN ({_SELECTED}) GROUP BY 1, 2 ORDER BY 1, 2
"""
PARTITIONED_ROWS_SQL = (
    "SELECT " + ", ".join(c for c in CENSUS_COLUMNS if c not in NAME_COLUMNS)
    + f", desc_distrito, desc_barrio FROM {_CLEAN}"
)
CLEAN_ROWS_SQL = f"SELECT {', '.join(CENSUS_COLUMNS)} FROM ({CLEAN_CENSUS_SQL})"
ZERO_BLANKS_SQL = "SELECT " + ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}" if c in COUNT_COLUMNS else c for c in CENSUS_COLUMNS
) + f" FROM {_CLEAN}"
CENSUS_REJECTS_SQL = f"""
SELECT value FROM (
  SELECT value, regexp_full_match(value, '{_SPLIT_PATTERN}') AS shaped,
         regexp_extract(value, '{_SPLIT_PATTERN}', {_NAMES}) AS g
  FROM census_lines WHERE value <> '{_header_sql}')
WHERE NOT shaped OR NOT ({" AND ".join(
    f"({_sql_field(c).rsplit(' AS ', 1)[0]}) IS NOT NULL" for c in CENSUS_COLUMNS if c not in NAME_COLUMNS
)})
"""

_REGEX_NAMES = "[" + ", ".join(f"'{c}'" for c in CENSUS_COLUMNS) + "]"


def _regex_field(c: str) -> str:
    raw = f"g.{c}"
    if c in NAME_COLUMNS:
        value = f"trim({raw}, ' ')"
    elif c in COUNT_COLUMNS:
        value = f"CASE WHEN {raw} = '' THEN 0 ELSE TRY_CAST({raw} AS INTEGER) END"
    else:
        value = f"TRY_CAST({raw} AS INTEGER)"
    return f"CASE WHEN m THEN {value} END AS {c}"


PARSE_REGEX_SQL = f"""
SELECT {", ".join(_regex_field(c) for c in CENSUS_COLUMNS)}
FROM (SELECT regexp_full_match(value, '{CENSUS_LINE_PATTERN}') AS m,
             regexp_extract(value, '{CENSUS_LINE_PATTERN}', {_REGEX_NAMES}) AS g
      FROM census_lines WHERE value <> '{_header_sql}')
"""
PROFILE_SQL = f"""
WITH people AS (
    SELECT desc_distrito AS d, desc_barrio AS b, cod_edad_int AS age,
           extranjeroshombres + extranjerosmujeres AS foreigners,
           espanoleshombres + espanolesmujeres + foreigners AS n
    FROM ({CLEAN_ROWS_SQL})
), placed AS (
    SELECT 'neighbourhood' AS level, d, b, age, foreigners, n FROM people
    UNION ALL SELECT 'district', d, NULL, age, foreigners, n FROM people
    UNION ALL SELECT 'city', NULL, NULL, age, foreigners, n FROM people
), running AS (
    SELECT *, sum(n) OVER (PARTITION BY level, d, b ORDER BY age) AS upto, sum(n) OVER (PARTITION BY level, d, b) AS total
    FROM placed
)
SELECT level, d, b, CAST(sum(n) AS BIGINT), sum(foreigners) / nullif(sum(n), 0), sum(n * age) / nullif(sum(n), 0),
       CASE WHEN sum(n) > 0 THEN min(age) FILTER (2 * upto >= total) END
FROM running GROUP BY level, d, b
"""
