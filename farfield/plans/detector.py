"""The anomaly detector: fit, flag, store and score.

A detector is a fitted feature model, a set of Euclidean K-means centres in
the scaled feature space and a distance threshold.  ``detect_anomalies``
fits one on a table of connections and flags the rows at least as far from
their centre as the n-th farthest; ``score_connections`` applies a stored
detector to new connections, in batch or as a stream.

Scale notes.  The vectorised training table is written to the shared
checkpoint folder once and read back, so the many K-means passes re-read
compact Parquet instead of repeating the de-duplication shuffle, and a lost
executor costs a re-read rather than a recomputation.  Distances to the
assigned centre are built-in arithmetic against a broadcast k-row table; the
threshold comes from a per-partition top-n; flagged rows are joined back to
the full records through a size-checked broadcast of their ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.operators import anomaly
from farfield.operators.joins import bounded_broadcast, join_records
from farfield.plans.clustering import (
    SPARSE,
    ClusterModel,
    assign_nearest,
    fit_clusters,
    mllib_vector,
    model_from_centres,
    with_sparse,
)
from farfield.plans.features import FeatureModel, fit_feature_model
from farfield.schema import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from farfield.session import materialize

# Vectors in one written file, some 10 MB in memory when sparse.  The files are far smaller, so tasks
# that read them by size alone would get gigabytes of vectors.
ROWS_PER_FILE = 30_000

FEATURE_COLUMNS = list(NUMERIC_FIELDS) + list(CATEGORICAL_FIELDS)


@dataclass
class Detector:
    """A stored detector: vectoriser, centres and threshold."""

    features: FeatureModel
    clusters: ClusterModel
    threshold: float | None

    def save(self, spark: SparkSession, path: str) -> None:
        self.features.save(spark, f"{path}/features")
        self.clusters.centres_frame(spark).write.mode("overwrite").parquet(f"{path}/centres")
        spark.createDataFrame([(self.threshold,)], "threshold double").write.mode(
            "overwrite"
        ).parquet(f"{path}/threshold")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Detector:
        return cls(
            FeatureModel.load(spark, f"{path}/features"),
            model_from_centres(spark.read.parquet(f"{path}/centres")),
            spark.read.parquet(f"{path}/threshold").first()["threshold"],
        )

    @classmethod
    def from_tables(
        cls, vocabulary: DataFrame, deviations: DataFrame, centres: DataFrame,
        threshold: float | None,
        numeric: list[str] | None = None, categorical: list[str] | None = None,
    ) -> Detector:
        """A detector from its tables: ``(field, value, index)``, ``(dim, deviation)``
        and ``(cluster, center)``."""
        devs = [r["deviation"] for r in deviations.orderBy("dim").collect()]
        fm = FeatureModel.from_tables(
            numeric or list(NUMERIC_FIELDS), categorical or list(CATEGORICAL_FIELDS),
            vocabulary.collect(), devs,
        )
        return cls(fm, model_from_centres(centres), threshold)


@dataclass
class Detection:
    """What ``detect_anomalies`` produced."""

    detector: Detector
    scored: DataFrame  # conn_id, cluster, distance for every included row
    flagged: DataFrame  # conn_id, cluster, distance at or above the threshold
    vectors: DataFrame  # conn_id, label, features (materialised)


def vectorise(
    spark: SparkSession, conns: DataFrame, model: FeatureModel,
    keep: tuple[str, ...] = ("conn_id", "label"), name: str = "vectors",
) -> DataFrame:
    """Write the model's vectors of ``conns`` to shared storage and read them back.

    Only sparse vectors are written.  The ``features`` arrays are made from them where a step reads arrays.
    """
    cols = [c for c in keep if c in conns.columns]
    vectors = with_sparse(model.transform(conns, keep=cols), model.size).drop("features")
    written = materialize(vectors, spark, name, ROWS_PER_FILE)
    sparse = "features" + SPARSE
    return written.select(*cols, vector_to_array(sparse).alias("features"), sparse)


def detect_anomalies(
    spark: SparkSession,
    conns: DataFrame,
    k: int = 192,
    n: int = 100,
    max_iter: int = 40,
    tol: float = 1e-5,
    seed: int = 42,
    prepared: tuple[FeatureModel, DataFrame] | None = None,
) -> Detection:
    """Fit the main model on ``conns`` and flag its farthest connections.

    ``conns`` holds one row per connection with the 38 numeric fields, the
    three categoricals, ``conn_id`` and optionally ``label``.  A caller that has
    fitted the features already passes them with the written vectors as ``prepared``.
    """
    if prepared:
        fm, vectors = prepared
    else:
        fm = fit_feature_model(conns)
        vectors = vectorise(spark, conns, fm)
    model = fit_clusters(vectors, k, max_iter=max_iter, tol=tol, seed=seed)
    # Each row goes to its exactly nearest written centre (MLlib's own
    # prediction prunes with a norm bound and can differ by rounding).
    # Written once, as the threshold and the flags both read it.
    scored = assign_nearest(vectors, model.centre_pairs()).select("conn_id", "cluster", "distance")
    scored = materialize(scored, spark, "distances")
    threshold = anomaly.threshold_value(scored, n)
    detector = Detector(fm, model, threshold)
    return Detection(detector, scored, anomaly.flag(scored, threshold), vectors)


def write_detection(spark: SparkSession, det: Detection, conn_records: DataFrame, out: str) -> None:
    """Write the detector, the fitted centres and the flagged records.

    ``conn_records`` are the full connection records, delivered copies included;
    flagged ones are kept once, with all their columns plus ``cluster`` and ``distance``.
    """
    det.detector.save(spark, f"{out}/detector")
    det.detector.clusters.centres_frame(spark).write.mode("overwrite").parquet(f"{out}/centres")
    records = conn_records.join(bounded_broadcast(det.flagged), "conn_id", "inner").distinct()
    records.write.mode("overwrite").parquet(f"{out}/flagged")


def score_connections(
    conns: DataFrame, detector: Detector, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``(conn_id, *keep, cluster, distance, anomalous)`` under a stored detector.

    Each vector goes to its nearest centre (ties to the smallest id).
    Connections missing a numeric or categorical field are not scored;
    categorical values the vocabulary lacks encode as all zeros.
    """
    vectors = detector.features.transform(conns, keep=("conn_id", *keep))
    near = assign_nearest(vectors, detector.clusters.centre_pairs(), "euclidean")
    t = detector.threshold
    anomalous = (F.col("distance") >= F.lit(float(t))) if t is not None else F.lit(False)
    return near.select("conn_id", *keep, "cluster", "distance", anomalous.alias("anomalous"))


def flag_with_centres(conns: DataFrame, centres: DataFrame, model: FeatureModel, n: int = 100) -> DataFrame:
    """Flag the n farthest connections from their nearest given centre."""
    vectors = model.transform(conns, keep=("conn_id",))
    near = assign_nearest(vectors, model_from_centres(centres).centre_pairs())
    scored = materialize(near.select("conn_id", "cluster", "distance"), conns.sparkSession, "distances")
    return anomaly.flag(scored, anomaly.threshold_value(scored, n))


def silhouette(vectors: DataFrame, assignments: DataFrame, features: str = "features") -> float | None:
    """Mean squared-Euclidean silhouette; None with fewer than two clusters.

    MLlib's evaluator computes it from per-cluster sums in two passes, with
    no pairwise distances.
    """
    return silhouette_of(
        join_records(vectors.select("conn_id", features), assignments.select("conn_id", "cluster")), features
    )


def silhouette_of(data: DataFrame, features: str = "features") -> float | None:
    """The same for vectors that carry their ``cluster``."""
    if data.select("cluster").distinct().limit(2).count() < 2:
        return None
    ev = ClusteringEvaluator(
        featuresCol="_vec", predictionCol="_pred", metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(
        ev.evaluate(
            data.select(
                mllib_vector(data, features).alias("_vec"),
                F.col("cluster").cast("double").alias("_pred"),
            )
        )
    )


def predict_label_by_cluster(conns: DataFrame, centres: DataFrame, model: FeatureModel) -> DataFrame:
    """``(conn_id, cluster, predicted)``: each connection gets its nearest
    cluster's majority label, learned from the labelled connections."""
    from farfield.functions.labels import label_key
    from farfield.operators.contingency import cluster_dominant_label, cluster_label_counts

    vectors = model.transform(conns, keep=("conn_id", "label"))
    near = assign_nearest(vectors, model_from_centres(centres).centre_pairs()).select(
        "conn_id", "cluster", label_key("label").alias("label_key")
    )
    # Written once: both the learned labels and the final join read it, and
    # the nearest-centre search should not run twice.
    near = materialize(near, near.sparkSession, "nearest-clusters")
    learned = cluster_dominant_label(cluster_label_counts(near)).select(
        "cluster", F.col("label").alias("predicted")
    )
    return near.join(bounded_broadcast(learned), "cluster", "left").select(
        "conn_id", "cluster", "predicted"
    )


def feature_space(conns: DataFrame, space: str) -> FeatureModel:
    """The fitted vectoriser of a named space: raw, scaled or mixed."""
    if space == "raw":
        return FeatureModel(list(NUMERIC_FIELDS), [])
    if space == "scaled":
        return fit_feature_model(conns, categorical=[], scale=True)
    if space == "mixed":
        return fit_feature_model(conns)
    raise ValueError("space must be 'raw', 'scaled' or 'mixed'")


def assign_to_centres(conns: DataFrame, centres: DataFrame, metric: str = "euclidean",
                      space: str = "mixed") -> DataFrame:
    """``(conn_id, cluster, distance)``: each vectorisable connection's nearest
    given centre (ties to the smallest id); zero vectors under cosine skip."""
    model = feature_space(conns, space)
    vectors = model.transform(conns, keep=("conn_id",))
    near = assign_nearest(vectors, model_from_centres(centres, metric).centre_pairs(), metric)
    return near.select("conn_id", "cluster", "distance")


def clustering_cost(conns: DataFrame, centres: DataFrame, space: str = "mixed") -> DataFrame:
    """One row ``(rows, cost)``: the sum of squared distances to the nearest centre."""
    near = assign_to_centres(conns, centres, "euclidean", space)
    return near.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"),
    )
