"""Which fields and types the JSON flight files really hold, and one schema that fits them all.

Input: ``flight_summaries(file_name, value)``; the lines of files named ``*.json`` are read.  A line is
good if it is one JSON object with distinct field names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path
from tessera.sources import catalog
from tessera.sources.readers import read_source
from tessera.sources.writers import stored, write_parquet, write_table

DATABASE = "flights"


def json_fields(value: Column) -> Column:
    """The fields of a text that is exactly one JSON object, by name; NULL for any other text.

    The parser ignores what follows a value, so the text is also parsed inside brackets and inside
    braces.  No text can close both of them early.
    """
    boxed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    fields = F.try_variant_get(boxed, "$[0]", "map<string,variant>")
    return F.when(F.try_parse_json(F.concat(F.lit('{"_":'), value, F.lit("}"))).isNotNull(), fields)


def value_type(value: Column) -> Column:
    """``boolean, string, bigint, double`` or ``complex``; NULL for a JSON null."""
    kind = F.schema_of_variant(value)
    plain = F.when(kind.isin("BOOLEAN", "STRING", "BIGINT"), F.lower(kind))
    return plain.when(kind.startswith("DECIMAL") | (kind == "DOUBLE"), "double").when(kind != "VOID", "complex")


def common_type(types: Column) -> Column:
    """One type for a set of types: numbers meet in ``double``, anything else in ``string``."""
    numbers = F.size(F.array_except(types, F.array(F.lit("bigint"), F.lit("double")))) == 0
    return F.when(F.size(types) == 1, types[0]).when(F.size(types) == 0, None).when(numbers, "double").otherwise("string")


def field_summary(lines: DataFrame) -> DataFrame:
    """``file_name, field, type, n``: how many lines hold the field with a value of the type.

    A NULL field stands for the line itself, with the type ``good`` or ``bad``.  ``lines`` has
    ``file_name`` and ``fields`` (see :func:`json_fields`).
    """
    line = F.struct(F.lit(None).cast("string").alias("field"), F.when(F.col("fields").isNull(), "bad").otherwise("good").alias("type"))
    cells = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field"), value_type(e["value"]).alias("type")))
    every = F.concat(F.array(line), F.coalesce(cells, F.array().cast("array<struct<field:string,type:string>>")))
    return lines.select("file_name", F.inline(every)).groupBy("file_name", "field", "type").agg(F.count(F.lit(1)).alias("n"))


def schema_of(summary: DataFrame) -> dict[str, str | None]:
    """The common type of every field, by name: the schema of all files together."""
    found = summary.where(F.col("field").isNotNull()).groupBy("field").agg(common_type(F.collect_set("type")).alias("type"))
    return {r.field: r.type for r in found.orderBy("field").collect()}


def departures(files: DataFrame, summary: DataFrame, schema: dict[str, str | None]) -> DataFrame:
    """One row per file and field of ``schema``: the file's type for it and how many lines lack it."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(t).cast("string").alias("common_type")) for f, t in schema.items()])
    fields = fields.cast("array<struct<field:string,common_type:string>>")
    known = summary.where(F.col("field").isNotNull()).groupBy("file_name", "field").agg(
        common_type(F.collect_set("type")).alias("file_type"), F.sum(F.when(F.col("type").isNotNull(), F.col("n"))).alias("typed")
    )
    good = summary.where(F.col("field").isNull()).groupBy("file_name").agg(F.sum(F.when(F.col("type") == "good", F.col("n"))).alias("good"))
    every = files.join(good, "file_name", "left").select("file_name", "good", F.inline(fields))
    return every.join(known, ["file_name", "field"], "left").select(
        "file_name", "field", "file_type", "common_type",
        (F.coalesce("good", F.lit(0)) - F.coalesce("typed", F.lit(0))).alias("missing"),
        (~F.col("file_type").eqNullSafe(F.col("common_type"))).alias("differs"),
    )


def column_names(fields: list[str]) -> dict[str, str]:
    """A table column for every field; names that differ in case only, or are taken, get a number."""
    names, taken = {}, {"file_name", "line"}
    for field in fields:
        name, k = field or "field", 1
        while name.lower() in taken:
            k += 1
            name = f"{field or 'field'}_{k}"
        taken.add(name.lower())
        names[field] = name
    return names


def typed_lines(lines: DataFrame, schema: dict[str, str | None]) -> DataFrame:
    """Good lines with a column per field in its common type, arrays and objects as JSON text.

    ``line`` keeps the text as written, since a number beyond 64 bits is only close as a double.
    """
    kinds = {None: "string", "complex": "string"}
    names = column_names(list(schema))
    columns = [
        F.try_variant_get(F.try_element_at("fields", F.lit(f)), "$", kinds.get(t, t)).alias(names[f]) for f, t in schema.items()
    ]
    return lines.where(F.col("fields").isNotNull()).select("file_name", *columns, F.col("value").alias("line"))


def report_schemas(lines: DataFrame, folder: str, table: str = f"{DATABASE}.json_lines") -> DataFrame:
    """Report where files depart from the common schema, and load all good lines under it.

    ``table`` is replaced; bad lines go to ``folder/quarantine`` with their file's name.
    """
    spark = lines.sparkSession
    json = lines.where(F.col("file_name").endswith(".json"))
    parsed = json.where(F.trim("value") != "").withColumn("fields", json_fields(F.col("value")))
    summary = stored(field_summary(parsed), f"{folder}/summary")
    schema = schema_of(summary)
    write_parquet(parsed.where(F.col("fields").isNull()).select("file_name", "value"), f"{folder}/quarantine")
    catalog.ensure_database(spark, table.split(".")[0], fresh_path(spark, "flights", "database"))
    write_table(typed_lines(parsed, schema), table)
    return departures(json.select("file_name").distinct(), summary, schema)


# --- jobs over a folder of source tables -----------------------------------------------------


def flights_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_schemas(read_source(spark, source_dir, "flight_summaries"), fresh_path(spark, "flights", "schemas"))
