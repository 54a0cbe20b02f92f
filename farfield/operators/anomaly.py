"""Scoring connections by their distance from a cluster centre.

A connection far from every centre fits no learned traffic pattern.  The
operators here turn centres and vectors into distances, pick a flagging
threshold, and report flagged connections against labels and categories.

Top-n work never sorts the whole table: ``orderBy(...).limit(n)`` plans as a
per-partition top-n followed by one small merge of n rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.labels import label_key
from farfield.functions.shares import ratio
from farfield.functions.vectors import cosine_distance, squared_distance
from farfield.operators.joins import bounded_broadcast, join_records
from farfield.operators.profile import with_category
from farfield.sources.tables import distinct_connections

# Most centres joined by broadcast to every row.
MAX_BROADCAST_CENTRES = 100_000


def distance_to_assigned(
    assigned: DataFrame, centres: DataFrame, dims: int, metric: str = "euclidean",
    features: str = "features",
) -> DataFrame:
    """Add ``distance`` from each row's ``features`` to its cluster's centre.

    ``assigned`` carries ``cluster`` and ``features``; ``centres`` is the
    ``(cluster, center)`` table, broadcast after a size check.  The
    assignment is used as given, even where another centre is nearer.  Rows
    whose cluster has no centre are dropped.  Euclidean distance is squared;
    cosine distance is ``1 - cos`` and null for a zero vector.
    """
    c = centres.select(F.col("cluster").alias("_cc"), F.col("center").alias("_center"))
    joined = assigned.join(
        bounded_broadcast(c, MAX_BROADCAST_CENTRES), assigned["cluster"] == c["_cc"], "inner"
    )
    if metric == "euclidean":
        dist = squared_distance(features, "_center", dims)
    elif metric == "cosine":
        dist = cosine_distance(features, "_center", dims)
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return joined.withColumn("distance", dist).drop("_cc", "_center")


def centroid_distance(
    vectors: DataFrame, assignments: DataFrame, centres: DataFrame, dims: int,
    metric: str = "euclidean",
) -> DataFrame:
    """``(conn_id, cluster, distance)`` for rows with a vector and an assignment."""
    assigned = join_records(vectors.select("conn_id", "features"), assignments.select("conn_id", "cluster"))
    return distance_to_assigned(assigned, centres, dims, metric).select(
        "conn_id", "cluster", "distance"
    )


def anomaly_threshold(distances: DataFrame, n: int = 100) -> DataFrame:
    """One row: the n-th largest distance, counting duplicates.

    The smallest distance when there are fewer than n rows; null when none.
    """
    top = (
        distances.where(F.col("distance").isNotNull())
        .select("distance")
        .orderBy(F.desc("distance"))
        .limit(n)
    )
    return top.agg(F.min("distance").alias("threshold"))


def threshold_value(distances: DataFrame, n: int = 100) -> float | None:
    """The threshold as a number (a single value reaches the driver)."""
    return anomaly_threshold(distances, n).first()["threshold"]


def flag(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Rows with ``distance >= threshold``; none when there is no threshold."""
    if threshold is None:
        return scored.where(F.lit(False))
    return scored.where(F.col("distance") >= F.lit(float(threshold)))


def top_anomalies(scored: DataFrame, n: int = 100, key: str = "conn_id") -> DataFrame:
    """The n rows farthest out, worst first, with rank 1..n.

    Ties are broken by ``key``, so exactly min(n, rows) rows return.
    """
    top = (
        scored.where(F.col("distance").isNotNull())
        .select(key, "cluster", "distance")
        .orderBy(F.desc("distance"), F.asc(key))
        .limit(n)
    )
    # At most n rows remain, so a single ordered window over them is cheap.
    w = Window.orderBy(F.desc("distance"), F.asc(key))
    return top.select(key, "cluster", "distance", F.row_number().over(w).cast("int").alias("rank"))


def approx_anomaly_threshold(
    distances: DataFrame, q: float = 0.9999, eps: float = 1e-4
) -> DataFrame:
    """One row: a distance whose rank lies within ``q ± eps`` of all distances.

    Uses Spark's mergeable quantile sketch: each partition summarises its
    distances and the summaries merge, so nothing is sorted.  The sketch's
    relative rank error is set to half of ``eps``.
    """
    accuracy = int(2.0 / eps) + 1
    return distances.where(F.col("distance").isNotNull()).agg(
        F.percentile_approx("distance", float(q), accuracy).alias("threshold")
    )


def _flag_column(conns: DataFrame, flagged: DataFrame) -> DataFrame:
    ids = flagged.select(F.col("conn_id").alias("_fid")).distinct()
    joined = conns.join(bounded_broadcast(ids), conns["conn_id"] == ids["_fid"], "left")
    return joined.withColumn("_flagged", F.col("_fid").isNotNull()).drop("_fid")


def anomaly_category_breakdown(
    conns: DataFrame, taxonomy: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Per ``(protocol_type, category)``: connections, flagged, share."""
    base = distinct_connections(conns, ["protocol_type", "label"])
    marked = _flag_column(base, flagged).withColumn("label_key", label_key("label"))
    per_label = marked.groupBy("protocol_type", "label_key").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if("_flagged").alias("flagged")
    )
    return (
        with_category(per_label, taxonomy)
        .groupBy("protocol_type", "category")
        .agg(
            F.sum("connections").cast("long").alias("connections"),
            F.sum("flagged").cast("long").alias("flagged"),
        )
        .withColumn("share", ratio("flagged", "connections"))
    )


def detector_label_recall(conns: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per label key: connections, flagged and their rate."""
    base = distinct_connections(conns, ["label"])
    marked = _flag_column(base, flagged)
    return (
        marked.groupBy(label_key("label").alias("label"))
        .agg(F.count(F.lit(1)).alias("connections"), F.count_if("_flagged").alias("flagged"))
        .withColumn("rate", ratio("flagged", "connections"))
    )


def sampled_cluster_sizes(assignments: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Cluster sizes estimated from a Bernoulli sample of assigned rows."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    return (
        assignments.select("conn_id", "cluster")
        .sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("sampled"))
        .withColumn("estimated", F.col("sampled") / F.lit(float(fraction)))
    )
