"""Counts over a stream that stay exact however late a row arrives.

Each micro-batch is counted on its own and its counts are written under the batch's id; a final count
is the sum over all batches.  No state is held while the stream runs, so there is nothing that a
watermark would have to drop, and an added file costs only its own rows.  A retried batch replaces its
own output, and the checkpoint records which batches are done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import output_path
from tessera.sources.readers import list_files, read_source

# Version of the layout of outputs and checkpoints.  A change to what is counted needs new ones.
STATE_VERSION = "v3"
BATCH_INTERVAL = "5 seconds"
FILE_MARKS = ["path", "modificationTime", "length"]


def read_line_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    source_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A Parquet folder as a stream of rows.

    Each micro-batch takes the files that arrived since the last one, at most
    ``files_per_batch`` of them when given (to bound batch size during a backlog).
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source_glob:
        reader = reader.option("pathGlobFilter", source_glob)
    return reader.parquet(folder)


def overwrite_per_batch(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch to ``folder/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def start_partial_counts(
    rows: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start a stream that writes ``count(batch)`` of every batch to ``output/batch_id=N``."""
    write = overwrite_per_batch(output)
    return (
        rows.writeStream.foreachBatch(lambda df, batch_id: write(count(df), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def total_counts(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``, the sum of every other column over all batches written so far."""
    batches = spark.read.parquet(output)
    counts = [c for c in batches.columns if c not in (*keys, "batch_id")]
    return batches.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def stream_dirs(spark: SparkSession, name: str, source_dir: str, table: str) -> tuple[str, str]:
    """Output and checkpoint folders that fit the table's files as they are now.

    Every run notes the files it finds.  Added files continue the count.  If a file noted earlier has
    changed or gone, its old rows are in the counts so far, and the count starts anew in new folders.
    """
    base = output_path(spark, source_dir, "streams", name, STATE_VERSION)
    notes = f"{base}/files"
    now = list_files(spark, f"{source_dir.rstrip('/')}/{table}.parquet")
    run = uuid.uuid4().hex
    try:
        noted = spark.read.parquet(notes)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        last = noted.agg(F.max_by("run", "noted_at")).first()[0]
        if noted.where(F.col("run") == last).join(now, FILE_MARKS, "left_anti").isEmpty():
            run = last
    now.select(F.lit(run).alias("run"), F.current_timestamp().alias("noted_at"), *FILE_MARKS).write.mode(
        "append"
    ).parquet(notes)
    return f"{base}/{run}/output", f"{base}/{run}/checkpoint"


def count_table_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    name: str,
    count: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream ``table`` through ``count`` until caught up and return the totals per ``keys``.

    Rerunning resumes from the checkpoint and reads only files added since.
    """
    output, checkpoint = stream_dirs(spark, name, source_dir, table)
    fields = read_source(spark, source_dir, table).schema.fields
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    # As a pattern, the path stands for a single file and for a folder of files alike.
    files = f"{source_dir.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"
    rows = read_line_stream(spark, files, schema, files_per_batch=files_per_batch)
    query = start_partial_counts(rows, count, output, checkpoint)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return total_counts(spark, output, keys)
