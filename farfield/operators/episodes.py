"""Joining a host's attack connections into episodes.

An episode is a run of equal attacks on one host without a long pause.  Connections are first
summed within short slices of time, in which no pause can be too long.  Only these sums are put in
order, so a flood costs as many rows as it has slices and services, not as it has connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.labels import is_attack, label_key

GAP_SECONDS = 600


def attack_episodes(conns: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``(dst_host, label, first_start, last_start, connections, services, src_bytes)`` for every episode.

    ``conns`` holds one row per connection with ``start_ts``, ``dst_host``, ``label``, ``service`` and
    ``src_bytes``.  Attacks on the same host with the same label belong together when they start at
    most ``gap_seconds`` apart, directly or through others between them.  A null host is a host of
    its own.  ``services`` counts distinct values; ``src_bytes`` is null where no value is known.
    """
    if gap_seconds < 0:
        raise ValueError("gap_seconds must not be negative")
    gap = gap_seconds * 1_000_000
    attacks = conns.select("dst_host", label_key("label").alias("label"), "service", "src_bytes", F.unix_micros("start_ts").alias("at"))
    attacks = attacks.where(is_attack("label")).withColumn("slice", F.expr(f"(at - pmod(at, {gap + 1})) div {gap + 1}"))
    sums = attacks.groupBy("dst_host", "label", "slice", "service").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("connections"), F.sum("src_bytes").alias("src_bytes")
    )
    kind = Window.partitionBy("dst_host", "label")
    earlier = kind.orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    up_to = kind.orderBy("slice").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pause = F.min("first").over(Window.partitionBy("dst_host", "label", "slice")) - F.max("last").over(earlier)
    begins = F.coalesce(pause > gap, F.lit(True))
    sums = sums.withColumn("begins", F.when(begins, F.col("slice")))
    sums = sums.withColumn("episode", F.max("begins").over(up_to))
    # One row for each service first, so that services can simply be counted.
    services = sums.groupBy("dst_host", "label", "episode", "service").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("connections").alias("connections"), F.sum("src_bytes").alias("src_bytes")
    )
    return services.groupBy("dst_host", "label", "episode").agg(
        F.timestamp_micros(F.min("first")).alias("first_start"), F.timestamp_micros(F.max("last")).alias("last_start"),
        F.sum("connections").alias("connections"), F.count("service").alias("services"), F.sum("src_bytes").alias("src_bytes"),
    ).drop("episode")


# Plain SQL (DuckDB dialect) stating the same result over a view named ``conn_log``.
ATTACK_EPISODES_SQL = """
WITH c AS (
  SELECT DISTINCT conn_id, start_ts, dst_host, service, src_bytes,
         NULLIF(regexp_replace(lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')), '\\.$', ''), '') AS label
  FROM conn_log),
a AS (SELECT *, start_ts - lag(start_ts) OVER (PARTITION BY dst_host, label ORDER BY start_ts) AS pause
      FROM c WHERE label <> 'normal'),
e AS (SELECT *, count(*) FILTER (WHERE pause > INTERVAL 10 MINUTES)
                OVER (PARTITION BY dst_host, label ORDER BY start_ts) AS episode FROM a)
SELECT dst_host, label, min(start_ts) AS first_start, max(start_ts) AS last_start, count(*) AS connections,
       count(DISTINCT service) AS services, CAST(sum(src_bytes) AS BIGINT) AS src_bytes
FROM e GROUP BY dst_host, label, episode
"""
