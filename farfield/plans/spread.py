"""Distance from a cluster that accounts for how its features spread and vary together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.operators.joins import bounded_broadcast, join_records
from farfield.session import materialize

# Added to every variance, so that constant and equal fields leave the covariance invertible.
RIDGE = 0.001
MAX_BROADCAST_CLUSTERS = 100_000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pooled_covariance(apart: DataFrame) -> np.ndarray:
    """Mean of ``d d^T`` over the vectors ``d`` in column ``apart``.

    Every task adds up its own products, so only sums of one matrix's size are shuffled.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = 0, 0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                total, rows = total + x.T @ x, rows + len(x)
        if rows:
            flat = np.append(total.ravel(), rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    sums = apart.select("apart").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value"))
    *values, rows = [value for _, value in sorted(map(tuple, sums.collect()))] or [0.0]
    side = int(np.sqrt(len(values)))
    return np.reshape(values, (side, side)) / max(rows, 1)


def mahalanobis_distance(vectors: DataFrame, assignments: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """``(conn_id, cluster, distance)`` of every connection with a vector and a cluster.

    ``distance`` is ``(x - m)^T (W + ridge I)^-1 (x - m)``, where m is the mean of the
    connection's cluster and W the covariance within clusters, pooled over all of them.  The
    vectors less their cluster's mean are written once, as both passes read them.
    """
    assigned = join_records(vectors.select("conn_id", "features"), assignments.select("conn_id", "cluster")).where("cluster is not null")
    means = assigned.groupBy("cluster").agg(vector_to_array(Summarizer.mean(array_to_vector(F.col("features")))).alias("mean"))
    joined = assigned.join(bounded_broadcast(means, MAX_BROADCAST_CLUSTERS), "cluster")
    apart = joined.select("conn_id", "cluster", F.zip_with("features", "mean", lambda x, m: x - m).alias("apart"))
    apart = materialize(apart, vectors.sparkSession, "within-clusters")
    covariance = pooled_covariance(apart)
    # With L L^T = W + ridge I the distance is the squared length of L^-1 (x - m), never negative.
    factor = np.linalg.inv(np.linalg.cholesky(covariance + ridge * np.eye(len(covariance))))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                y = _matrix(batch.column(2)) @ factor.T
                distance = pa.array(np.einsum("ij,ij->i", y, y))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), distance], ["conn_id", "cluster", "distance"])

    return apart.mapInArrow(measured, "conn_id long, cluster int, distance double")
