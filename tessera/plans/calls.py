"""Emergency-call dispatch analytics.

Input: ``fire_calls``, one row per dispatched unit (a call has one to four rows sharing
``CallNumber``), read with its declared 28-column schema.  :func:`typed_calls` renames the
delay and replaces the three text times by timestamps; the yearly reports filter on the
parsed incident date and are plain partial/final aggregates.

Dates are parsed strictly: a value must have the exact written shape (two-digit month and
day, four-digit year; ``AM``/``PM`` for the 12-hour clock) and be a real date, otherwise it is
NULL.  That keeps day-first and two-digit-year text out of the yearly reports instead of
misreading it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.columns import parse_timestamp
from tessera.operators.aggregates import distinct_count
from tessera.operators.associations import associations
from tessera.operators.joins import bounded_broadcast
from tessera.operators.ranking import top_k
from tessera.operators.sets import require_same_rows
from tessera.session import output_path
from tessera.sources import catalog
from tessera.sources.readers import read_avro, read_csv_exact, read_csv_inferred, read_json, read_parquet
from tessera.sources.writers import write_avro, write_csv, write_json, write_parquet

# Declared schema of the dispatch rows.
FIRE_CALLS_SCHEMA = (
    "CallNumber int, UnitID string, IncidentNumber int, CallType string, CallDate string, "
    "WatchDate string, CallFinalDisposition string, AvailableDtTm string, Address string, "
    "City string, Zipcode int, Battalion string, StationArea string, Box string, "
    "OriginalPriority string, Priority string, FinalPriority int, ALSUnit boolean, "
    "CallTypeGroup string, NumAlarms int, UnitType string, UnitSequenceInCallDispatch int, "
    "FirePreventionDistrict string, SupervisorDistrict string, Neighborhood string, "
    "Location string, RowID string, Delay float"
)

DATE_FORMAT = "MM/dd/yyyy"
DATETIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_DATETIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"

DESCRIPTIONS = (
    "Battalion", "CallType", "City", "Neighborhood", "Priority", "StationArea", "SupervisorDistrict", "UnitType", "Zipcode"
)
TEXT_TIMES = ("CallDate", "WatchDate", "AvailableDtTm")
MEDICAL = "Medical Incident"


def read_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dispatch rows with the declared schema (never inferred)."""
    return spark.read.schema(FIRE_CALLS_SCHEMA).parquet(f"{source_dir.rstrip('/')}/fire_calls.parquet")


def _shaped(c: str, shape: str, fmt: str) -> Column:
    return F.when(F.col(c).rlike(shape), parse_timestamp(c, fmt))


def typed_calls(calls: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Rename ``Delay`` to ``ResponseDelayedinMins``; replace the text times by timestamps.

    ``IncidentDate`` and ``OnWatchDate`` are midnight of ``CallDate`` and ``WatchDate``;
    ``AvailableDtTS`` is ``AvailableDtTm`` on the 12-hour clock.  They are appended last.
    """
    date_shape = _DATE_SHAPE if date_format == DATE_FORMAT else r"^.+$"
    return (
        calls.withColumnRenamed("Delay", "ResponseDelayedinMins")
        .withColumns(
            {
                "IncidentDate": _shaped("CallDate", date_shape, date_format),
                "OnWatchDate": _shaped("WatchDate", _DATE_SHAPE, DATE_FORMAT),
                "AvailableDtTS": _shaped("AvailableDtTm", _DATETIME_SHAPE, DATETIME_FORMAT),
            }
        )
        .drop(*TEXT_TIMES)
    )


def in_year(typed: DataFrame, year: int) -> DataFrame:
    """Rows whose incident date falls in the calendar ``year``.

    Written as a half-open timestamp range so it can be pushed to a stored typed table.
    """
    start = F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return typed.where((F.col("IncidentDate") >= start) & (F.col("IncidentDate") < end))


# --- analyses --------------------------------------------------------------------------------


def excluding_type(calls: DataFrame, call_type: str = MEDICAL) -> DataFrame:
    """Incident, availability text and type of every call whose type is not ``call_type``."""
    return calls.where(F.col("CallType") != call_type).select(
        "IncidentNumber", "AvailableDtTm", "CallType"
    )


def call_types(calls: DataFrame) -> DataFrame:
    """Distinct non-NULL call types."""
    return calls.where(F.col("CallType").isNotNull()).select("CallType").distinct()


def call_type_count(calls: DataFrame) -> DataFrame:
    """How many distinct non-NULL call types there are, as one row."""
    return distinct_count(calls, "CallType", "n_types")


def delayed(typed: DataFrame, minutes: float = 5.0) -> DataFrame:
    """Response delays strictly above ``minutes``."""
    return typed.where(F.col("ResponseDelayedinMins") > minutes).select("ResponseDelayedinMins")


def years(typed: DataFrame) -> DataFrame:
    """Distinct incident years, ascending (NULL first when some dates did not parse)."""
    return (
        typed.select(F.year("IncidentDate").alias("year"))
        .distinct()
        .orderBy(F.col("year").asc_nulls_first())
    )


def top_types(calls: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest non-NULL call types (ties: type ascending)."""
    counts = (
        calls.where(F.col("CallType").isNotNull())
        .groupBy("CallType")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k(counts, [F.col("count").desc(), F.col("CallType").asc()], k)


def summary(typed: DataFrame) -> DataFrame:
    """Total alarms and the mean, minimum and maximum response delay over all rows."""
    delay = F.col("ResponseDelayedinMins")
    return typed.agg(
        F.sum("NumAlarms").cast("bigint").alias("total_alarms"),
        F.avg(delay).alias("avg_delay"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
    )


def types_in_year(typed: DataFrame, year: int = 2018) -> DataFrame:
    """Distinct call types of one year, a NULL type included."""
    return in_year(typed, year).select("CallType").distinct()


def by_month(typed: DataFrame, year: int = 2018) -> DataFrame:
    """Rows per month of one year, busiest first."""
    return (
        in_year(typed, year)
        .groupBy(F.month("IncidentDate").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("month").asc())
    )


def by_neighbourhood(typed: DataFrame, year: int = 2018, city: str = "San Francisco") -> DataFrame:
    """Rows per neighbourhood for one year and one exact city name."""
    return (
        in_year(typed, year)
        .where(F.col("City") == city)
        .groupBy("Neighborhood")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("Neighborhood").asc())
    )


def slowest_neighbourhoods(typed: DataFrame, year: int = 2018) -> DataFrame:
    """Mean response delay per neighbourhood in one year, slowest first."""
    return (
        in_year(typed, year)
        .groupBy("Neighborhood")
        .agg(F.avg("ResponseDelayedinMins").alias("avg_delay"))
        .orderBy(F.col("avg_delay").desc(), F.col("Neighborhood").asc())
    )


def by_week(typed: DataFrame, year: int = 2018) -> DataFrame:
    """Rows per ISO-8601 week number among the incidents of one calendar year."""
    return (
        in_year(typed, year)
        .groupBy(F.weekofyear("IncidentDate").alias("week"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("week").asc())
    )


def by_area_and_zip(calls: DataFrame) -> DataFrame:
    """Rows per (neighbourhood, zip code) over all years, most first."""
    return (
        calls.groupBy("Neighborhood", "Zipcode")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc())
    )


def units_per_call(typed: DataFrame) -> DataFrame:
    """Per call: distinct dispatch rows (copies of a row count once) and the first and last
    time a unit became available."""
    return typed.groupBy("CallNumber").agg(
        F.count_distinct("RowID").alias("n_units"),
        F.min("AvailableDtTS").alias("first_available"),
        F.max("AvailableDtTS").alias("last_available"),
    )


def delay_quartiles(typed: DataFrame) -> DataFrame:
    """Per battalion and incident year: the number of known delays and their exact first
    quartile, median and third quartile (linear interpolation between order statistics).

    Exact without gathering a group's delays in one place: delays are counted per value, and a
    window over a group's distinct values turns running counts into positions.
    """
    delays = typed.where(F.col("ResponseDelayedinMins").isNotNull()).select(
        "Battalion",
        F.year("IncidentDate").alias("year"),
        F.col("ResponseDelayedinMins").cast("double").alias("delay"),
    )
    counts = delays.groupBy("Battalion", "year", "delay").agg(F.count(F.lit(1)).alias("n"))
    group = ["Battalion", "year"]
    ordered = Window.partitionBy(*group).orderBy("delay")
    placed = counts.withColumns(
        {
            "upto": F.sum("n").over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("n").over(Window.partitionBy(*group)),
        }
    )

    def value_at(position: Column) -> Column:
        covers = (F.col("upto") - F.col("n") <= position) & (position < F.col("upto"))
        return F.min(F.when(covers, F.col("delay")))

    def quantile(p: float) -> Column:
        h = (F.col("total") - 1) * p
        low, high = value_at(F.floor(h)), value_at(F.ceil(h))
        fraction = F.max(h - F.floor(h))
        return low + fraction * (high - low)

    return placed.groupBy(*group).agg(
        F.max("total").alias("n_delays"),
        quantile(0.25).alias("q1_delay"),
        quantile(0.5).alias("median_delay"),
        quantile(0.75).alias("q3_delay"),
    )


def delay_outliers(typed: DataFrame, reach: float = 1.5) -> DataFrame:
    """Dispatches whose delay lies more than ``reach`` interquartile ranges outside the quartiles
    of their battalion and year, longest first; copies of a dispatch are listed once."""
    known = typed.where(F.col("ResponseDelayedinMins").isNotNull() & ~F.isnan("ResponseDelayedinMins"))
    quartiles = delay_quartiles(known).select(
        F.col("Battalion").alias("of"), F.col("year").alias("in_year"), F.col("q1_delay").alias("q1"), F.col("q3_delay").alias("q3")
    )
    rows = known.select(
        "RowID", "CallNumber", "CallType", "Battalion", F.year("IncidentDate").alias("year"), "ResponseDelayedinMins"
    )
    same_group = F.col("Battalion").eqNullSafe(F.col("of")) & F.col("year").eqNullSafe(F.col("in_year"))
    delay, span = F.col("ResponseDelayedinMins").cast("double"), reach * (F.col("q3") - F.col("q1"))
    outside = (delay < F.col("q1") - span) | (delay > F.col("q3") + span)
    listed = rows.join(bounded_broadcast(quartiles), same_group).where(outside).drop("of", "in_year")
    return listed.dropDuplicates(["RowID"]).orderBy(F.desc("ResponseDelayedinMins"), "RowID")


def export(typed: DataFrame, folder: str) -> DataFrame:
    """Write Parquet, JSON lines and CSV with a header under ``folder``; return Parquet read back.

    JSON and CSV are written from the Parquet files, so the text times are parsed once.  All three
    are read back with the typed schema, and the export fails if they differ.
    """
    spark, schema = typed.sparkSession, typed.schema
    write_parquet(typed, f"{folder}/parquet")
    rows = read_export(spark, folder, "parquet", schema)
    write_json(rows, f"{folder}/json")
    write_csv(rows, f"{folder}/csv", header=True)
    require_same_rows({fmt: read_export(spark, folder, fmt, schema) for fmt in ("parquet", "json", "csv")})
    return rows


def read_export(spark: SparkSession, folder: str, fmt: str, schema: StructType | str) -> DataFrame:
    """Read one format of :func:`export` back with the typed schema."""
    if fmt == "csv":
        return read_csv_exact(spark, f"{folder}/csv", schema)
    if fmt == "json":
        return read_json(spark, f"{folder}/json", schema)
    return spark.read.schema(schema).parquet(f"{folder}/parquet")


def round_trip_inferred(calls: DataFrame, folder: str) -> DataFrame:
    """Write rows as CSV with a header and read back with inferred types.

    Empty text is written unquoted, so it reads back as NULL like a missing value; edge spaces
    are kept.
    """
    (
        calls.write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    return read_csv_inferred(calls.sparkSession, folder)


def avro_round_trip(typed: DataFrame, folder: str, view: str = "fire_calls_avro") -> tuple[DataFrame, DataFrame]:
    """Write rows as Avro (replacing earlier output) and read them back directly and through a
    temporary view over the folder.  Raises ``FormatUnavailable`` without the Avro connector."""
    spark = typed.sparkSession
    write_avro(typed, folder)
    direct = read_avro(spark, folder)
    catalog.create_view_over_files(spark, view, "avro", folder)
    return direct, spark.table(view)


def column_associations(calls: DataFrame, columns: tuple[str, ...] = DESCRIPTIONS) -> DataFrame:
    """How strongly the columns that describe a dispatch depend on each other; copies count once."""
    return associations(calls.select("RowID", *columns).dropDuplicates(["RowID"]), columns)


# --- jobs over a folder of source tables -----------------------------------------------------


def _typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_calls(read_calls(spark, source_dir))


def calls_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_associations(read_calls(spark, source_dir))


def calls_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    path = output_path(spark, source_dir, "calls", "typed")
    write_parquet(_typed(spark, source_dir), path)
    return read_parquet(spark, path)


def calls_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return export(_typed(spark, source_dir), output_path(spark, source_dir, "calls", "export"))


def calls_avro_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return avro_round_trip(_typed(spark, source_dir), output_path(spark, source_dir, "calls", "avro"))[0]


def calls_read_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    return round_trip_inferred(
        read_calls(spark, source_dir), output_path(spark, source_dir, "calls", "csv_inferred")
    )


def calls_excluding_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return excluding_type(read_calls(spark, source_dir))


def calls_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return call_types(read_calls(spark, source_dir))


def calls_types_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return call_type_count(read_calls(spark, source_dir))


def calls_delayed(spark: SparkSession, source_dir: str) -> DataFrame:
    return delayed(_typed(spark, source_dir))


def calls_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return years(_typed(spark, source_dir))


def calls_top_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_types(read_calls(spark, source_dir))


def calls_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary(_typed(spark, source_dir))


def calls_types_in_year(
    spark: SparkSession, source_dir: str, year: int = 2018, date_format: str = DATE_FORMAT
) -> DataFrame:
    return types_in_year(typed_calls(read_calls(spark, source_dir), date_format), year)


def calls_by_month(spark: SparkSession, source_dir: str, year: int = 2018) -> DataFrame:
    return by_month(_typed(spark, source_dir), year)


def calls_by_neighbourhood(
    spark: SparkSession, source_dir: str, year: int = 2018, city: str = "San Francisco"
) -> DataFrame:
    return by_neighbourhood(_typed(spark, source_dir), year, city)


def calls_slowest_neighbourhoods(spark: SparkSession, source_dir: str, year: int = 2018) -> DataFrame:
    return slowest_neighbourhoods(_typed(spark, source_dir), year)


def calls_by_week(spark: SparkSession, source_dir: str, year: int = 2018) -> DataFrame:
    return by_week(_typed(spark, source_dir), year)


def calls_units_per_call(spark: SparkSession, source_dir: str) -> DataFrame:
    return units_per_call(_typed(spark, source_dir))


def calls_delay_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_quartiles(_typed(spark, source_dir))


def calls_delay_outliers(spark: SparkSession, source_dir: str, reach: float = 1.5) -> DataFrame:
    return delay_outliers(_typed(spark, source_dir), reach)


def calls_by_area_and_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_area_and_zip(read_calls(spark, source_dir))


# --- checking SQL (DuckDB dialect) -----------------------------------------------------------

_KEPT = (
    "CallNumber, UnitID, IncidentNumber, CallType, CallFinalDisposition, Address, City, Zipcode, "
    "Battalion, StationArea, Box, OriginalPriority, Priority, FinalPriority, ALSUnit, "
    "CallTypeGroup, NumAlarms, UnitType, UnitSequenceInCallDispatch, FirePreventionDistrict, "
    "SupervisorDistrict, Neighborhood, Location, RowID"
)

TYPED_CALLS_SQL = f"""
SELECT {_KEPT}, Delay AS ResponseDelayedinMins,
  CASE WHEN regexp_full_match(CallDate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
       THEN try_strptime(CallDate, '%m/%d/%Y') END AS IncidentDate,
  CASE WHEN regexp_full_match(WatchDate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
       THEN try_strptime(WatchDate, '%m/%d/%Y') END AS OnWatchDate,
  CASE WHEN regexp_full_match(AvailableDtTm, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
       THEN try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') END AS AvailableDtTS
FROM fire_calls
"""
_T = f"({TYPED_CALLS_SQL})"
_Y = f"(SELECT * FROM {_T} WHERE year(IncidentDate) = 2018)"

EXCLUDING_TYPE_SQL = (
    "SELECT IncidentNumber, AvailableDtTm, CallType FROM fire_calls "
    "WHERE CallType <> 'Medical Incident'"
)
TYPES_SQL = "SELECT DISTINCT CallType FROM fire_calls WHERE CallType IS NOT NULL"
TYPES_COUNT_SQL = "SELECT count(DISTINCT CallType) AS n_types FROM fire_calls"
DELAYED_SQL = "SELECT Delay AS ResponseDelayedinMins FROM fire_calls WHERE Delay > 5"
YEARS_SQL = f"SELECT DISTINCT year(IncidentDate) AS year FROM {_T} ORDER BY year NULLS FIRST"
TOP_TYPES_SQL = (
    "SELECT CallType, count(*) AS count FROM fire_calls WHERE CallType IS NOT NULL "
    "GROUP BY CallType ORDER BY count DESC, CallType LIMIT 10"
)
SUMMARY_SQL = (
    "SELECT CAST(sum(NumAlarms) AS BIGINT) AS total_alarms, avg(Delay) AS avg_delay, "
    "min(Delay) AS min_delay, max(Delay) AS max_delay FROM fire_calls"
)
TYPES_IN_YEAR_SQL = f"SELECT DISTINCT CallType FROM {_Y}"
BY_MONTH_SQL = (
    f"SELECT month(IncidentDate) AS month, count(*) AS count FROM {_Y} "
    "GROUP BY 1 ORDER BY count DESC, month"
)
BY_NEIGHBOURHOOD_SQL = (
    f"SELECT Neighborhood, count(*) AS count FROM {_Y} WHERE City = 'San Francisco' "
    "GROUP BY 1 ORDER BY count DESC, Neighborhood NULLS FIRST"
)
SLOWEST_NEIGHBOURHOODS_SQL = (
    f"SELECT Neighborhood, avg(ResponseDelayedinMins) AS avg_delay FROM {_Y} "
    "GROUP BY 1 ORDER BY avg_delay DESC NULLS LAST, Neighborhood NULLS FIRST"
)
BY_WEEK_SQL = (
    f"SELECT CAST(weekofyear(IncidentDate) AS INTEGER) AS week, count(*) AS count FROM {_Y} "
    "GROUP BY 1 ORDER BY count DESC, week"
)
BY_AREA_AND_ZIP_SQL = (
    "SELECT Neighborhood, Zipcode, count(*) AS count FROM fire_calls GROUP BY 1, 2"
)
UNITS_PER_CALL_SQL = f"""
SELECT CallNumber, count(DISTINCT RowID) AS n_units, min(AvailableDtTS) AS first_available,
       max(AvailableDtTS) AS last_available
FROM {_T} GROUP BY CallNumber
"""

def _int_or_text(column: str) -> str:
    return f"TRY_CAST(NULLIF({column}, '') AS INTEGER) AS {column}"


READ_INFERRED_SQL = f"""
SELECT CallNumber, NULLIF(UnitID, '') AS UnitID, IncidentNumber, NULLIF(CallType, '') AS CallType,
       NULLIF(CallDate, '') AS CallDate, NULLIF(WatchDate, '') AS WatchDate,
       NULLIF(CallFinalDisposition, '') AS CallFinalDisposition,
       NULLIF(AvailableDtTm, '') AS AvailableDtTm, NULLIF(Address, '') AS Address,
       NULLIF(City, '') AS City, Zipcode, NULLIF(Battalion, '') AS Battalion,
       {_int_or_text("StationArea")}, {_int_or_text("Box")},
       NULLIF(OriginalPriority, '') AS OriginalPriority, NULLIF(Priority, '') AS Priority,
       FinalPriority, ALSUnit, NULLIF(CallTypeGroup, '') AS CallTypeGroup, NumAlarms,
       NULLIF(UnitType, '') AS UnitType, UnitSequenceInCallDispatch,
       NULLIF(FirePreventionDistrict, '') AS FirePreventionDistrict,
       {_int_or_text("SupervisorDistrict")}, NULLIF(Neighborhood, '') AS Neighborhood,
       NULLIF(Location, '') AS Location, NULLIF(RowID, '') AS RowID,
       CAST(CAST(Delay AS VARCHAR) AS DOUBLE) AS Delay
FROM fire_calls
"""
DELAY_QUARTILES_SQL = f"""
SELECT Battalion, year(IncidentDate) AS year, count(*) AS n_delays,
       quantile_cont(d, 0.25) AS q1_delay, quantile_cont(d, 0.5) AS median_delay,
       quantile_cont(d, 0.75) AS q3_delay
FROM (SELECT *, CAST(ResponseDelayedinMins AS DOUBLE) AS d FROM {_T})
WHERE d IS NOT NULL GROUP BY 1, 2
"""
DELAY_OUTLIERS_SQL = f"""
WITH known AS (
    SELECT *, year(IncidentDate) AS year FROM {_T} WHERE ResponseDelayedinMins IS NOT NULL AND NOT isnan(ResponseDelayedinMins)
), quartiles AS (
    SELECT Battalion, year, quantile_cont(CAST(ResponseDelayedinMins AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(ResponseDelayedinMins AS DOUBLE), 0.75) AS q3
    FROM known GROUP BY 1, 2
)
SELECT DISTINCT RowID, CallNumber, CallType, k.Battalion, k.year, ResponseDelayedinMins, q1, q3
FROM known k JOIN quartiles q ON k.Battalion = q.Battalion AND k.year IS NOT DISTINCT FROM q.year
WHERE ResponseDelayedinMins < q1 - 1.5 * (q3 - q1) OR ResponseDelayedinMins > q3 + 1.5 * (q3 - q1)
"""

ASSOCIATIONS_SQL = """
WITH once AS (
    SELECT DISTINCT ON (RowID) RowID, Battalion, CallType, City, Neighborhood, Priority, StationArea,
           SupervisorDistrict, UnitType, CAST(Zipcode AS VARCHAR) AS Zipcode FROM fire_calls
),
long AS (UNPIVOT once ON COLUMNS(* EXCLUDE RowID) INTO NAME col VALUE val),
names AS (SELECT unnest(['Battalion', 'CallType', 'City', 'Neighborhood', 'Priority', 'StationArea',
                         'SupervisorDistrict', 'UnitType', 'Zipcode']) AS col),
seen AS (
    SELECT a.col AS ca, b.col AS cb, a.val AS va, b.val AS vb, count(*) AS o
    FROM long a JOIN long b ON a.RowID = b.RowID AND a.col < b.col GROUP BY ALL
),
sides AS (
    SELECT *, sum(o) OVER (PARTITION BY ca, cb, va) AS r, sum(o) OVER (PARTITION BY ca, cb, vb) AS c FROM seen
),
found AS (
    SELECT ca, cb, CAST(sum(o) AS BIGINT) AS n, least(count(DISTINCT va), count(DISTINCT vb)) AS k,
           sum(o * o / (r * c)) - 1 AS phi FROM sides GROUP BY ca, cb
)
SELECT a.col, b.col, coalesce(n, 0), CASE WHEN k > 1 THEN sqrt(greatest(phi, 0) / (k - 1)) END
FROM names a JOIN names b ON a.col < b.col LEFT JOIN found ON ca = a.col AND cb = b.col
"""
