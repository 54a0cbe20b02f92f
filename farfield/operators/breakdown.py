"""Where attacks and anomalies fall: by protocol, service, category and label, and by host and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.labels import is_attack
from farfield.functions.shares import percentage
from farfield.operators.joins import bounded_broadcast
from farfield.operators.profile import LABEL_KEY_SQL, with_category, with_label_key

LEVELS = ["protocol_type", "service", "category", "label"]


def attack_breakdown(conns: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Counts of attacks at five levels, from all of them down to each label.

    Level 0 holds all attacks; each further level splits the groups of the one above by one
    more of ``LEVELS``.  Columns finer than a row's level are null, as is a service that is not
    known: ``level`` tells them apart.  ``of_attacks``, ``of_connections`` and ``of_parent`` are
    percentages of all attacks, of all connections and of the group one level up.

    Connections are counted once, by protocol, service and label; all levels and totals come
    from these counts.
    """
    counts = with_label_key(conns).groupBy("protocol_type", "service", "label_key").agg(F.count("*").alias("n"))
    counts = counts.withColumn("connections", F.sum("n").over(Window.partitionBy()))
    attacks = with_category(counts.where(is_attack("label_key")), taxonomy).withColumnRenamed("label_key", "label")
    levels = attacks.rollup(*LEVELS).agg(
        F.sum("n").alias("count"), F.max("connections").alias("connections"), F.grouping_id().alias("rolled_up")
    )
    levels = levels.where("count > 0").withColumn("level", (len(LEVELS) - F.bit_count("rolled_up")).cast("int"))
    # The groups that share a parent agree in its columns, and add up to it.
    is_parent = [F.when(F.col("level") > i + 1, F.col(c)) for i, c in enumerate(LEVELS)]
    parent = F.sum("count").over(Window.partitionBy("level", *is_parent))
    attacks_in_all = F.sum("count").over(Window.partitionBy("level"))
    return levels.select("*", parent.alias("parent"), attacks_in_all.alias("attacks")).select(
        "level", *LEVELS, "count", percentage("count", "attacks").alias("of_attacks"),
        percentage("count", "connections").alias("of_connections"), percentage("count", "parent").alias("of_parent"),
    )


# Plain SQL (DuckDB dialect) stating the same result over views named after the tables.
def _breakdown_sql() -> str:
    levels = []
    share = lambda total: f"CAST((count * 20000 + {total}) // (2 * {total}) AS DOUBLE) / 100"
    for level in range(len(LEVELS) + 1):
        shown = [c if i < level else f"CAST(NULL AS VARCHAR) AS {c}" for i, c in enumerate(LEVELS)]
        above = ", ".join(LEVELS[: max(level - 1, 0)])
        parent = f"CAST(sum(count(*)) OVER ({'PARTITION BY ' + above if above else ''}) AS BIGINT) AS parent"
        group = f"GROUP BY {', '.join(LEVELS[:level])}" if level else "HAVING count(*) > 0"
        levels.append(f"SELECT {level} AS level, {', '.join(shown)}, count(*) AS count, {parent} FROM a {group}")
    return f"""
WITH c AS (SELECT DISTINCT ON (conn_id) * FROM conn_log),
k AS (SELECT protocol_type, service, {LABEL_KEY_SQL} AS label FROM c),
a AS (SELECT k.protocol_type, k.service, coalesce(t.category, 'unknown') AS category, k.label
      FROM k LEFT JOIN attack_types t ON t.label = k.label WHERE k.label <> 'normal'),
n AS (SELECT (SELECT count(*) FROM a) AS attacks, (SELECT count(*) FROM c) AS connections),
l AS ({' UNION ALL '.join(levels)})
SELECT level, {', '.join(LEVELS)}, count, {share('attacks')} AS of_attacks, {share('connections')} AS of_connections,
       {share('parent')} AS of_parent
FROM l, n
"""


ATTACK_BREAKDOWN_SQL = _breakdown_sql()


def flagged_host_summary(conns: DataFrame, flagged: DataFrame) -> DataFrame:
    """``(dst_host, hour, flagged, connections)`` for hosts and hours with a flagged connection.

    ``conns`` holds one row per connection; repeated and unknown ids in ``flagged`` do not matter.  A
    host that draws most connections is counted in every task before anything is shuffled.
    """
    ids = flagged.select(F.col("conn_id").alias("flagged_id")).distinct()
    marked = conns.select("conn_id", "dst_host", F.date_trunc("hour", "start_ts").alias("hour")).join(
        bounded_broadcast(ids), F.col("conn_id") == F.col("flagged_id"), "left"
    )
    counts = marked.groupBy("dst_host", "hour").agg(F.count("flagged_id").alias("flagged"), F.count("*").alias("connections"))
    return counts.where("flagged > 0")
