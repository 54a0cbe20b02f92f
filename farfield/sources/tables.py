"""Reading the connection tables.

Tables live as Parquet under one root folder, one ``<name>.parquet`` entry per
table.  Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the scan of whichever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.schema import CONN_LOG_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def conn_log(spark: SparkSession, root: str) -> DataFrame:
    """The delivered connection log, one row per delivery."""
    return read_table(spark, root, "conn_log").select(*CONN_LOG_COLUMNS)


def distinct_connections(
    log: DataFrame, columns: list[str] | tuple[str, ...] | None = None, key: str = "conn_id"
) -> DataFrame:
    """One row per connection record, with ``key`` and ``columns`` (default all).

    A record delivered twice repeats every column, so the distinct rows of
    any projection that contains the key are exactly one per record.  The
    plan is a hash aggregate keyed on the projected columns, with no
    aggregate buffers: one shuffle as wide as the columns the caller asked
    for, and partial aggregation already drops copies that share a
    partition.  Projecting *before* de-duplication matters: Catalyst cannot
    prune columns through ``dropDuplicates``, which would carry every column
    through a sort-based aggregate.  Record ids are random 63-bit values
    delivered at most a few times each, so the shuffle is evenly spread
    however skewed the other columns are.
    """
    if columns is None:
        cols = list(log.columns)
    else:
        cols = [key] + [c for c in columns if c != key]
    return log.select(*cols).distinct()


def connections(
    spark: SparkSession, root: str, columns: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """The connection log with each record once, restricted to ``columns``."""
    return distinct_connections(conn_log(spark, root), columns)


def attack_types(spark: SparkSession, root: str) -> DataFrame:
    """Attack taxonomy: ``(label, category)``, one row per label."""
    return read_table(spark, root, "attack_types").select("label", "category")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivered capture lines: ``(file_name, line_no, line)``."""
    return read_table(spark, root, "conn_feed_lines").select(
        "file_name", "line_no", "line"
    )
