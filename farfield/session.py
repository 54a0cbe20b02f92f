"""Session settings and shared storage.

Jobs that must survive the loss of executors write intermediate tables and
streaming checkpoints under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  On a cluster the library never picks a folder itself
and fails clearly when the setting is missing; a session on one machine gets a
temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings a job over the connection tables relies on.  Adaptive execution
# sizes shuffles and splits skewed partitions at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Small files that one task reads at most, and the bytes that opening one counts for.
FILES_PER_READ = 4
FILE_COST = 4 << 20

# Paths of the tables written so far within the innermost ``temporary_tables`` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            path = None
    if not path and spark.conf.get("spark.master", "").split("[")[0] == "local":
        path = tempfile.mkdtemp(prefix="farfield-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables or streaming checkpoints need a shared folder"
        )
    return str(path).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/farfield/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that are written in this block when it ends.

    Results that read such a table have to be written or collected within the
    block.  Tables that other threads or jobs write are left alone.
    """
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for path in written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def intermediate_path(spark: SparkSession, name: str) -> str:
    """A fresh path for a table that a surrounding ``temporary_tables`` block removes."""
    path = scratch_path(spark, name)
    if (written := _written.get()) is not None:
        written.append(path)
    return path


def materialize(df: DataFrame, spark: SparkSession, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage: a lost executor re-reads the written table rather
    than recomputing the shuffles behind it.  Several passes over the result
    (model fits, reports) then share one computation.  ``rows_per_file`` bounds the
    rows of a file, for rows that are much larger in memory than on disk; a task then
    reads a few files at most, however large the table is.
    """
    path = intermediate_path(spark, name)
    df.write.mode("error").option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return (small_reads(spark) if rows_per_file else spark).read.parquet(path)


def small_reads(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose tasks read at most ``FILES_PER_READ`` small files each.

    Spark packs files into tasks by their size on disk, which says little about rows that
    are compressed well.  The limit is a session's setting, so the caller's own stays as it is.
    """
    reader = spark.newSession()
    known = reader.conf.getAll
    for key, value in spark.conf.getAll.items():
        if known.get(key) != value and spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    reader.conf.set("spark.sql.files.openCostInBytes", FILE_COST)
    reader.conf.set("spark.sql.files.maxPartitionBytes", FILES_PER_READ * FILE_COST)
    return reader


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the copy.

    Spark removes the copy once the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
