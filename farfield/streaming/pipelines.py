"""Continuous versions of the connection jobs, on Structured Streaming.

Every pipeline reads delivered files as they land (a file source, or any
source with the same columns), keeps its progress in a checkpoint folder on
shared storage and writes its result exactly once across stops and
restarts:

* ``ingest_stream`` writes each micro-batch's good rows and rejected lines
  under a folder named after the batch id, replacing it on replay, so a
  restarted batch rewrites its own output instead of adding a copy;
* ``label_distribution_stream`` and ``hourly_attack_stream`` de-duplicate
  records by id in the state store, then aggregate with state; results go to
  a table through ``foreachBatch`` with the same replace-on-replay rule;
* ``score_stream`` and ``alert_stream`` append to file sinks, whose commit
  log makes each micro-batch visible exactly once.

De-duplication keeps every record id seen so far in the state store
(RocksDB when configured, see ``farfield.session.RECOMMENDED_CONF``), so a
copy is recognised however late it arrives; the state is partitioned by id
across the shuffle partitions and grows with the number of distinct records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farfield.functions.labels import is_attack, label_key
from farfield.functions.shares import percentage
from farfield.plans.detector import Detector, score_connections
from farfield.schema import FIELD_NAMES
from farfield.sources.feed import parse_feed_lines

MAX_FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files at ``path`` (a folder, a glob or one file) as a stream.

    A backlog is worked off in micro-batches of ``max_files_per_trigger`` files, so
    that a stop costs one of them at most.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # The file source watches a folder or a glob; a single file becomes
        # the glob ``folder/{name}``, which matches only that file.
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---- ingest ------------------------------------------------------------------
def ingest_stream(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse arriving capture lines into ``out/connections`` and ``out/quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_lines(batch).persist()
        try:
            parsed.where(F.col("reason").isNull()).select(
                "file_name", "line_no", *FIELD_NAMES
            ).write.mode("overwrite").parquet(f"{out}/connections/batch_id={batch_id}")
            parsed.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", "line", "reason"
            ).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def ingested_connections(spark: SparkSession, out: str) -> DataFrame:
    """The typed connection table an ``ingest_stream`` has written."""
    return spark.read.parquet(f"{out}/connections").select("file_name", "line_no", *FIELD_NAMES)


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "line", "reason")


# ---- running reports ------------------------------------------------------------
def utc_hour(ts: str) -> F.Column:
    """The start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)



def _unique(records: DataFrame, columns: list[str]) -> DataFrame:
    return records.select("conn_id", *columns).dropDuplicates(["conn_id"])


def label_distribution_stream(
    records: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``(label, count, percentage)`` over all distinct records at ``out``."""
    counts = (
        _unique(records, ["label"])
        .groupBy(label_key("label").alias("label"))
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # In complete mode each batch holds the whole (small) result table.
        from pyspark.sql import Window

        total = F.sum("count").over(Window.partitionBy())
        batch.select("label", "count", percentage("count", total).alias("percentage")).write.mode(
            "overwrite"
        ).parquet(out)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now)


def hourly_attack_stream(
    records: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep connections and attacks per start hour and protocol at ``out``.

    Late records update the hour they started in: the aggregation runs in
    update mode and every batch writes the rows it changed, tagged with the
    batch id; ``hourly_counts`` reads the latest row per key.
    """
    counts = (
        _unique(records, ["start_ts", "protocol_type", "label"])
        .groupBy(utc_hour("start_ts").alias("hour"), F.col("protocol_type"))
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.count_if(is_attack(label_key("label"))).alias("attacks"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest counts per ``(hour, protocol_type)`` written by the stream."""
    updates = spark.read.parquet(out)
    latest = updates.groupBy("hour", "protocol_type").agg(
        F.max_by(F.struct("connections", "attacks"), "batch_id").alias("v")
    )
    return latest.select("hour", "protocol_type", "v.connections", "v.attacks")


# ---- scoring ----------------------------------------------------------------------
def score_stream(
    records: DataFrame, detector: Detector, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append ``(conn_id, cluster, distance, anomalous)`` for each new record."""
    needed = detector.features.required()
    scored = score_connections(_unique(records, needed), detector)
    writer = scored.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


def alert_stream(
    records: DataFrame, detector: Detector, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one alert per new record the detector flags as anomalous."""
    needed = detector.features.required()
    unique = _unique(records, needed + ["start_ts", "dst_host"])
    alerts = score_connections(unique, detector, keep=("start_ts", "dst_host")).where("anomalous")
    writer = (
        alerts.select("conn_id", "start_ts", "dst_host", "cluster", "distance")
        .writeStream.format("parquet").option("path", out).outputMode("append")
    )
    return _start(writer, checkpoint, available_now)
