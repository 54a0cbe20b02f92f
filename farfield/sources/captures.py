"""Loading a folder of capture files that grows.

Lines are parsed into one table, good and bad ones together, under a number of their own for
each load.  A catalogue then records which load holds each file, with the file's size and
time of change.  Readers follow the latest catalogue.  So a load takes effect as a whole
or not at all, and a file that has grown is loaded anew in place of its earlier rows.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farfield.operators.joins import bounded_broadcast
from farfield.schema import CONNECTION_SCHEMA, FIELD_NAMES
from farfield.sources.feed import parse_feed_lines

CATALOGUE = "file_name string, size long, changed timestamp, load string"


def _file_name(folder: str) -> Column:
    """The file's path below ``folder``, without the ending of a compressed file."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = urlparse(folder).path.rstrip("/") + "/"
    below = F.substring(path, F.instr(path, inside) + len(inside), F.length(path))
    return F.regexp_replace(below, r"\.gz$", "")


def _latest_catalogue(spark: SparkSession, out: str) -> tuple[DataFrame, int]:
    """The catalogue of the latest load and its version; an empty one before the first load."""
    try:
        versions = spark.read.schema(f"{CATALOGUE}, version int").parquet(f"{out}/catalogue")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CATALOGUE), 0
    latest = versions.agg(F.max("version")).first()[0] or 0
    return versions.where(F.col("version") == latest).drop("version"), latest


def load_capture_folder(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Load new and changed capture files below ``folder`` into the tables at ``out``.

    Returns ``captured_connections``: the typed rows and the lines set aside.  Both are what a fresh
    load of the folder would give.  Files may be plain or gzip-compressed; only a line feed ends a
    line, and no line affects another.  A load that fails leaves the tables as they were.

    The driver holds the names of the files, as Spark's own listing of a folder does.
    """
    known, version = _latest_catalogue(spark, out)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = listed.select(_file_name(folder).alias("file_name"), F.col("length").alias("size"), F.col("modificationTime").alias("changed"), "path")
    load, before = f"load-{uuid.uuid4().hex}", {(f.file_name, f.size, f.changed): f.load for f in known.collect()}
    # A file that changes after this listing differs from the catalogue and is loaded next time.
    found = [(*f, before.get((f.file_name, f.size, f.changed), load)) for f in files.collect()]
    changed = [re.sub(r"([\\*?\[\]{},])", r"\\\1", path) for _, _, _, path, held_by in found if held_by == load]
    if changed:
        lines = spark.read.option("lineSep", "\n").text(changed)
        lines = lines.select(_file_name(folder).alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
        parsed = parse_feed_lines(lines).drop("line_no")
        good = F.col("reason").isNull()
        parsed = parsed.withColumns({"line": F.when(~good, F.col("line")), "outcome": F.when(good, "good").otherwise("bad")})
        parsed.write.partitionBy("outcome").parquet(f"{out}/lines/load={load}")
    if changed or len(found) != len(before) or not version:
        rows = [(name, size, time, held_by) for name, size, time, _, held_by in found]
        spark.createDataFrame(rows, CATALOGUE).write.parquet(f"{out}/catalogue/version={version + 1}")
    return captured_connections(spark, out)


def captured_connections(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The connection table ``(file_name, 42 fields)`` and the quarantine table ``(file_name, line, reason)``."""
    catalogue, _ = _latest_catalogue(spark, out)
    if not catalogue.take(1):
        fields = [T.StructField("file_name", T.StringType())]
        empty = lambda schema: spark.createDataFrame([], schema)
        return empty(T.StructType(fields + CONNECTION_SCHEMA.fields)), empty("file_name string, line string, reason string")
    held = bounded_broadcast(catalogue.select("file_name", "load"))
    lines = spark.read.parquet(f"{out}/lines").join(held, ["file_name", "load"], "left_semi")
    part = lambda outcome, *columns: lines.where(F.col("outcome") == outcome).select("file_name", *columns)
    return part("good", *FIELD_NAMES), part("bad", "line", "reason")
