"""Session-level helpers: the shared work folder and scoped caching.

Jobs that write tables (ingest, exports, catalog tables, stream checkpoints) need a folder that
every executor can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only a local session without that setting (a
test or a laptop run) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import contextlib
import hashlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_ROOT_NAME = "tessera"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder for this session's job output.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory).  When neither is set
    and the master is local, a new temporary folder is created and installed as the checkpoint
    directory, so later calls in the same session agree.  On a non-local master without the
    setting this raises, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. ``job_path(spark, 'census', 'clean')``.

    Stable paths are meant for outputs written in overwrite mode: rerunning a job replaces
    its earlier output.
    """
    return "/".join([shared_dir(spark), _ROOT_NAME, *parts])


def source_key(source_dir: str) -> str:
    """A short stable key for an input folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def output_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A stable path for a job's output built from ``source_dir``: reruns on the same input
    replace it, other inputs get their own."""
    return job_path(spark, *parts, source_key(source_dir))


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return job_path(spark, *parts, uuid.uuid4().hex)


@contextlib.contextmanager
def persisted(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a block and release it afterwards.

    MEMORY_AND_DISK spills partitions that do not fit instead of recomputing them, and lost
    cached blocks are recomputed from lineage if an executor goes away.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()
