"""What the document operators share: text columns, stored steps, and Arrow text as bytes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_path

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Makes Spark delete a job's shuffle files when the job ends, not when the driver next collects garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_of(column: str = "text") -> Column:
    """The text column with NULL read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def packed_row(docs: DataFrame, without: tuple[str, ...] = ("text", "n_chars")) -> Column:
    """A row's other columns as one struct, to carry them along whatever they are called."""
    return F.struct(*[docs[c] for c in docs.columns if c not in without])


def documents_with(rows: DataFrame, text: Column | str, columns: list[str]) -> DataFrame:
    """The document columns kept in ``row``, with a new text and its length."""
    new = {"text": F.col(text) if isinstance(text, str) else text}
    new["n_chars"] = F.length(new["text"]).cast("long")
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder that all executors share, and read it back.

    Later steps then start from files, so a lost executor costs only its own tasks, and the shuffle
    files that led here are deleted.  A chain of steps thus needs the disk of one shuffle at a time.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def with_matches(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` like a join by name, except that a NULL ``doc_id`` matches a NULL one."""
    right = right.withColumnRenamed("doc_id", "matched_id")
    on = [left[k] == right[k] for k in keys if k != "doc_id"] + [left["doc_id"].eqNullSafe(right["matched_id"])]
    joined = left.join(right, on, how)
    for k in keys:
        joined = joined.drop("matched_id" if k == "doc_id" else right[k])
    return joined


def groups_for(rows: int, rows_per_group: int) -> int:
    """How many hash groups keep a group near ``rows_per_group`` rows."""
    return max(1, math.ceil(rows / rows_per_group))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow string column as one byte array and ``len + 1`` offsets, without copying."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    values = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if len(offsets) == 0:
        return values[:0], np.zeros(1, np.int64)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together stay near ``max_bytes``.

    A single longer text still comes whole, in a run of its own.
    """
    _, offsets = string_bytes(batch.column(batch.schema.get_field_index(column)))
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield batch.slice(start, end - start)
        start = end
