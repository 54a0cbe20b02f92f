"""Taking a delivery of raw capture lines through a stored detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.plans.detector import ROWS_PER_FILE, Detector, score_connections
from farfield.schema import CATEGORICAL_FIELDS
from farfield.session import materialize
from farfield.sources.feed import good_connection_rows, parse_feed_lines, rejected_lines

# Lines that one task checks, on average.  They take little space on disk, so tasks that read them by
# size alone would each check millions.
LINES_PER_TASK = 30_000


def score_capture_delivery(spark: SparkSession, lines: DataFrame, detector: Detector, out: str) -> DataFrame:
    """Score one delivery of ``lines (file_name, line_no, line)`` and report on each of its files.

    Every good line is a connection of its own.  Writes bad lines with their reason to ``out/quarantine`` and
    ``(file_name, line_no, cluster, distance, anomalous)`` of good ones to ``out/scores``.  Both tables belong to this
    delivery and replace what an earlier run of it wrote.

    Returns per file: ``lines``, ``bad``, ``good``, ``unseen`` (good lines with a protocol, service or flag
    that the detector does not know), ``flagged`` and ``farthest``, the largest distance of a good line.
    """
    dealt = lines.repartition(lines.count() // LINES_PER_TASK + 1, "file_name", "line_no")
    # Written once, as the quarantine and the scores both read it, and a vector uses each field several times.
    parsed = materialize(parse_feed_lines(dealt).drop("line"), spark, "checked-lines", ROWS_PER_FILE)
    rejected_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    known = lambda f: F.array(*[F.lit(v) for v in detector.features.vocab.get(f, [])]).cast("array<string>")
    unseen = F.lit(False)
    for field in CATEGORICAL_FIELDS:
        unseen = unseen | ~F.array_contains(known(field), F.col(field))
    good = good_connection_rows(parsed).withColumnRenamed("line_no", "conn_id").withColumn("unseen", unseen)
    scored = score_connections(good, detector, keep=("file_name", "unseen")).withColumnRenamed("conn_id", "line_no")
    scored.write.mode("overwrite").parquet(f"{out}/scores")

    bad = spark.read.parquet(f"{out}/quarantine").groupBy("file_name").agg(F.count("*").alias("bad"))
    files = spark.read.parquet(f"{out}/scores").groupBy("file_name").agg(
        F.count("*").alias("good"), F.count_if("unseen").alias("unseen"),
        F.count_if("anomalous").alias("flagged"), F.max("distance").alias("farthest"),
    )
    number = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return files.join(bad, "file_name", "full").select(
        "file_name", (number("bad") + number("good")).alias("lines"),
        *[number(name).alias(name) for name in ("bad", "good", "unseen", "flagged")], "farthest",
    )
