"""How labels spread over clusters.

Everything here starts from the contingency table ``(cluster, label, count)``:
one partially aggregated pass over the assigned connections, after which the
table holds at most k × labels rows.  Entropies, majority labels and spread
summaries are computed on that small table, so no cluster's rows are ever
gathered into one task, however large the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.labels import label_key
from farfield.functions.shares import ratio
from farfield.operators.joins import join_records
from farfield.schema import NUMERIC_FIELDS
from farfield.sources.tables import distinct_connections


def labelled_assignments(assignments: DataFrame, conns: DataFrame) -> DataFrame:
    """``(conn_id, cluster, label_key)`` for every assigned connection.

    ``assignments`` holds ``(conn_id, cluster)`` one row per record; ``conns``
    the connections (any copies are removed here).  The join is an equi-join
    on the record id; Spark shuffles both sides on it, evenly.
    """
    labels = distinct_connections(conns, ["label"]).select(
        "conn_id", label_key("label").alias("label_key")
    )
    return join_records(assignments.select("conn_id", "cluster"), labels)


def cluster_label_counts(assigned: DataFrame, key: str = "label_key") -> DataFrame:
    """``(cluster, label, count)`` ordered by cluster, then label."""
    return (
        assigned.groupBy("cluster", F.col(key).alias("label"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("cluster", F.asc_nulls_last("label"))
    )


def _labelled(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("label").isNotNull())


def cluster_label_ranked(counts: DataFrame) -> DataFrame:
    """Labels ranked within each cluster by count, then label (null last)."""
    w = Window.partitionBy("cluster").orderBy(F.desc("count"), F.asc_nulls_last("label"))
    return counts.select(
        "cluster", "label", "count", F.row_number().over(w).cast("int").alias("rank")
    )


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """``(cluster, count)`` of assigned connections."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("count"))


def clusters_per_label(counts: DataFrame) -> DataFrame:
    """``(label, clusters)``: distinct clusters holding each label."""
    return (
        _labelled(counts)
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("clusters"))
    )


def labels_per_cluster(counts: DataFrame, min_count: int = 10) -> DataFrame:
    """``(cluster, labels)``: labels with at least ``min_count`` connections."""
    return (
        _labelled(counts)
        .groupBy("cluster")
        .agg(F.count_if(F.col("count") >= F.lit(min_count)).alias("labels"))
    )


def cluster_dominant_label(counts: DataFrame) -> DataFrame:
    """``(cluster, label, count, share)`` of each cluster's majority label."""
    lab = _labelled(counts)
    w = Window.partitionBy("cluster").orderBy(F.desc("count"), F.asc("label"))
    total = F.sum("count").over(Window.partitionBy("cluster"))
    ranked = lab.select("*", F.row_number().over(w).alias("_r"), total.alias("_n"))
    return ranked.where(F.col("_r") == 1).select(
        "cluster", "label", "count", ratio("count", "_n").alias("share")
    )


def cluster_entropy(counts: DataFrame) -> DataFrame:
    """``(cluster, n, entropy)``: label entropy in nats over labelled rows."""
    lab = _labelled(counts).where(F.col("count") > 0)
    n = F.sum("count").over(Window.partitionBy("cluster"))
    p = lab.select("cluster", "count", (F.col("count") / n).alias("p"))
    return p.groupBy("cluster").agg(
        F.sum("count").cast("long").alias("n"),
        (-F.sum(F.col("p") * F.log(F.col("p")))).alias("entropy"),
    ).select("cluster", "n", (F.col("entropy") + F.lit(0.0)).alias("entropy"))


def weighted_entropy(entropies: DataFrame, *by: Column) -> DataFrame:
    """``(n, score)``: size-weighted mean entropy, for each ``by`` if given; null score when n is 0."""
    return entropies.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.try_divide(F.sum(F.col("n") * F.col("entropy")), F.sum("n").cast("double")).alias(
            "score"
        ),
    )


def cluster_purity_report(counts: DataFrame, min_count: int = 10) -> DataFrame:
    """Per cluster: size, labelled, majority label and share, entropy, labels_10."""
    sizes = counts.groupBy("cluster").agg(F.sum("count").cast("long").alias("size"))
    dom = cluster_dominant_label(counts).select(
        "cluster",
        F.col("label").alias("dominant_label"),
        F.col("share").alias("dominant_share"),
    )
    ent = cluster_entropy(counts).select(
        "cluster", F.col("n").alias("labelled"), "entropy"
    )
    lab10 = labels_per_cluster(counts, min_count).select(
        "cluster", F.col("labels").alias("labels_10")
    )
    return (
        sizes.join(ent, "cluster", "left")
        .join(dom, "cluster", "left")
        .join(lab10, "cluster", "left")
        .select(
            "cluster",
            "size",
            F.coalesce("labelled", F.lit(0)).cast("long").alias("labelled"),
            "dominant_label",
            "dominant_share",
            "entropy",
            F.coalesce("labels_10", F.lit(0)).cast("long").alias("labels_10"),
        )
    )


def label_spread_summary(counts: DataFrame, min_count: int = 10) -> DataFrame:
    """One row: the widest-spread label and the most mixed cluster.

    Both come from one aggregation over the union of two small tables
    (labels with their cluster counts, clusters with their label counts).
    """
    per_label = clusters_per_label(counts).select(
        F.lit("label").alias("kind"), "label", F.col("clusters").alias("v"),
        F.lit(None).cast("int").alias("cluster"),
    )
    per_cluster = labels_per_cluster(counts, min_count).select(
        F.lit("cluster").alias("kind"), F.lit(None).cast("string").alias("label"),
        F.col("labels").alias("v"), "cluster",
    )
    both = per_label.unionByName(per_cluster)
    return both.agg(
        F.expr("max(v) FILTER (WHERE kind = 'label')").cast("long").alias("max_clusters"),
        F.expr("min_by(label, struct(-v, label)) FILTER (WHERE kind = 'label')").alias(
            "spread_label"
        ),
        F.expr("max(v) FILTER (WHERE kind = 'cluster')").cast("long").alias("max_labels"),
        F.expr("min_by(cluster, struct(-v, cluster)) FILTER (WHERE kind = 'cluster')")
        .cast("int")
        .alias("mixed_cluster"),
    )


def cluster_feature_means(
    assigned: DataFrame, fields: list[str] | tuple[str, ...] = NUMERIC_FIELDS
) -> DataFrame:
    """``(cluster, field, mean, n)`` over each field's non-null values.

    All fields are aggregated per cluster at once; only the result is turned
    into a row per field.
    """
    means = [F.struct(F.avg(F.col(c).cast("double")).alias("mean"), F.count(c).alias("n")).alias(c) for c in fields]
    wide = assigned.groupBy("cluster").agg(*means)
    rows = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c)["mean"].alias("mean"), F.col(c)["n"].alias("n")) for c in fields])
    return wide.select("cluster", F.inline(rows))
