"""Remove lines that repeat across documents, steered by keep bitmaps instead of texts.

Lines travel as (hash, document, position).  They are range-partitioned by hash and sorted by
document and position, so the first occurrences of a line stream past in order.  What returns to a
document is a bitmap of dropped lines, 64 to a number, and only its own text is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents_with, groups_for, packed_row, stored, text_of, with_matches
from tessera.llm.line_rules import line_key
from tessera.sources.readers import read_source


def dropped_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False, lines_per_salt: int = 250_000
) -> DataFrame:
    """Bitmaps of the lines to drop, for documents that lose any.

    A line found in at least ``min_documents`` documents is dropped everywhere, or everywhere but
    in the first document (lowest ``doc_id``, NULL before all) with ``keep_first``.  ``same`` is the
    hash of a text; rows are one document if both it and ``doc_id`` agree.  Returns ``doc_id``,
    ``same`` and ``dropped``, a map from word number to 64 bits; bit ``i % 64`` of word ``i div 64`` is line i.

    Each hash is split by document into salts, one for every ``lines_per_salt`` lines of the corpus, so
    that a line that a third of all documents carry is sorted, and later matched, in many tasks.  Only one
    row per hash and salt is summed up in between.
    """
    lines = stored(
        docs.select("doc_id", "same", F.posexplode(F.transform(F.split("text", "\n"), line_key)).alias("position", "key"))
        .where(F.col("key") != "")
        .select("doc_id", "same", "position", F.xxhash64("key").alias("line")),
        "line-hashes",
    )
    salts = groups_for(lines.count(), lines_per_salt)
    lines = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id", "same"), F.lit(salts)))
    ordered = lines.repartitionByRange("line", "salt").sortWithinPartitions("line", "salt", "doc_id", "same", "position")
    run = Window.partitionBy("line", "salt").orderBy("doc_id", "same", "position")
    document = F.struct("doc_id", "same")
    first = ordered.withColumn("before", F.lag(document).over(run)).where(~F.col("before").eqNullSafe(document))
    common = (
        first.groupBy("line", "salt").agg(F.count("*").alias("documents"), F.min(document).alias("keeper"))
        .groupBy("line").agg(F.sum("documents").alias("documents"), F.min("keeper").alias("keeper"), F.collect_list("salt").alias("salts"))
        .where(F.col("documents") >= min_documents).select("line", "keeper", F.explode("salts").alias("salt"))
    )
    hit = lines.join(common, ["line", "salt"])
    if keep_first:
        hit = hit.where(F.col("keeper") != document)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("position", F.lit(64)).cast("int"))
    return (
        hit.groupBy("doc_id", "same", F.floor(F.col("position") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "same").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def is_dropped(dropped: Column, position: Column) -> Column:
    """Whether a bitmap drops the line at ``position``."""
    bits = F.coalesce(F.try_element_at(dropped, F.floor(position / 64)), F.lit(0).cast("long"))
    return F.call_function("getbit", bits, F.pmod(position, F.lit(64)).cast("int")) == 1


def drop_common_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Cut the lines that :func:`dropped_lines` marks out of every document.

    Returns ``doc_id``, ``row`` (the other input columns), ``kept_text``, ``n_lines`` (before dropping)
    and ``n_dropped``.
    Lines are compared without white space at their ends and without ASCII case; blank lines
    always stay.  A NULL or empty text is one empty line.  Repeated rows count as one document and
    lose their lines alike; different texts under one ``doc_id`` are different documents.
    """
    own = docs.select("doc_id", text_of().alias("text"), packed_row(docs).alias("row"))
    own = own.withColumn("same", F.xxhash64("text"))
    marked = with_matches(own, dropped_lines(own, min_documents, keep_first), ["doc_id", "same"], "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~is_dropped(F.col("dropped"), i))
    cut = marked.select(
        "doc_id", "row", "text", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.inline(F.array(F.struct(F.when(F.col("dropped").isNotNull(), kept).alias("kept")))),
    )
    return cut.select(
        "doc_id", "row", "n_lines",
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("kept_text"),
    )


def keep_first_lines(docs: DataFrame) -> DataFrame:
    """The documents with every common line left only in the first document that has it."""
    return documents_with(drop_common_lines(docs, keep_first=True), "kept_text", docs.columns)


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses to lines found in ten documents, and what is left."""
    cut = drop_common_lines(read_source(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
