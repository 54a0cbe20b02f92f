"""Nearest centres, distances, silhouette and the detector against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farfield.functions.vectors import nearest_centre
from farfield.operators import anomaly, quality
from farfield.plans import detector, spread
from farfield.plans.features import FeatureModel, indicators
from farfield.sources import tables


@pytest.fixture()
def points(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(c, 0.5, size=(40, 4)) for c in (0.0, 4.0, 8.0)])
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    return x, spark.createDataFrame(rows, "conn_id long, features array<double>")


def test_distance_to_assigned_uses_given_cluster(spark):
    vec = spark.createDataFrame([(1, [0.0, 0.0], 1)], "conn_id long, features array<double>, cluster int")
    centres = spark.createDataFrame([(0, [0.0, 0.0]), (1, [3.0, 4.0])], "cluster int, center array<double>")
    row = anomaly.distance_to_assigned(vec, centres, 2).first()
    assert row.distance == 25.0
    cos = anomaly.distance_to_assigned(
        spark.createDataFrame([(1, [1.0, 0.0], 1)], "conn_id long, features array<double>, cluster int"),
        centres, 2, "cosine").first()
    assert cos.distance == pytest.approx(1 - 3 / 5)


def test_silhouette_matches_pairwise(spark, points):
    x, df = points
    labels = np.repeat([0, 1, 2], 40)
    assign = spark.createDataFrame([(i, int(c)) for i, c in enumerate(labels)], "conn_id long, cluster int")
    got = detector.silhouette(df, assign)
    d = ((x[:, None, :] - x[None]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(float(np.mean(s)), rel=1e-6)
    one = assign.withColumn("cluster", F.lit(0))
    assert detector.silhouette(df, one) is None


def test_detector_laws(spark, sf0001):
    conns = tables.connections(spark, sf0001)
    det = detector.detect_anomalies(spark, conns, k=8, n=100)
    scored = {r.conn_id: (r.cluster, r.distance) for r in det.scored.collect()}
    flagged = {r.conn_id for r in det.flagged.collect()}
    assert len(flagged) >= min(100, len(scored))
    lowest_flagged = min(scored[i][1] for i in flagged)
    assert all(d < lowest_flagged for i, (_, d) in scored.items() if i not in flagged)
    # every flagged row sits at its nearest written centre, at that distance
    centres = det.detector.clusters.centre_pairs()
    vec = {r.conn_id: np.array(r.features) for r in det.vectors.collect()}
    c = np.array([v for _, v in centres])
    for i in flagged:
        d = ((c - vec[i]) ** 2).sum(1)
        assert d[scored[i][0]] == pytest.approx(d.min(), rel=1e-9, abs=1e-9)
        assert scored[i][1] == pytest.approx(d[scored[i][0]], rel=1e-9)


def test_stored_detector_round_trip(spark, sf0001, tmp_path):
    conns = tables.connections(spark, sf0001)
    det = detector.detect_anomalies(spark, conns, k=5, n=20)
    det.detector.save(spark, str(tmp_path / "d"))
    again = detector.Detector.load(spark, str(tmp_path / "d"))
    scored = detector.score_connections(conns, again)
    assert scored.where("anomalous").count() >= 20
    centres = det.detector.clusters.centres_frame(spark)
    assignments = spark.createDataFrame(det.scored.select("conn_id", "cluster").collect())
    dist = anomaly.centroid_distance(det.vectors, assignments, centres, det.detector.features.size)
    plan = dist._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_keyed_sample_is_stable_and_nested(spark, sf0001):
    conns = tables.connections(spark, sf0001, ["label"])
    small = {r.conn_id for r in quality.sample_by_key(conns, 0.1).collect()}
    big = {r.conn_id for r in quality.sample_by_key(conns.repartition(3), 0.3).collect()}
    assert small and small <= big


def test_predict_label_by_cluster(spark):
    conns = spark.createDataFrame(
        [(1, 1.0, "a."), (2, 2.0, "A"), (3, 9.0, "b."), (4, 11.0, None), (5, 12.0, "B. "), (6, 0.5, None)],
        "conn_id long, x double, label string",
    )
    centres = spark.createDataFrame([(0, [0.0]), (1, [10.0]), (2, [100.0])], "cluster int, center array<double>")
    got = {r.conn_id: (r.cluster, r.predicted)
           for r in detector.predict_label_by_cluster(conns, centres, FeatureModel(["x"], [])).collect()}
    assert got == {1: (0, "a"), 2: (0, "a"), 3: (1, "b"), 4: (1, "b"), 5: (1, "b"), 6: (0, "a")}


def test_nearest_centre_is_exact_for_large_values_and_ties(spark):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 500, (200, 6)).astype(float) + [5e8, 0, 0, 0, 0, 0]
    points[150:] = points[:50]  # repeated centres: the smaller id wins
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    frame = spark.createDataFrame(rows, "id int, features array<double>")
    found = frame.select("id", nearest_centre("features", rows).alias("n")).collect()
    assert {r["id"]: (r["n"]["cluster"], r["n"]["distance"]) for r in found} == {i: (i % 150, 0.0) for i in range(200)}


def test_many_categories_get_a_slot_each(spark):
    names = [f"v{i}" for i in range(12_000)]
    frame = spark.createDataFrame([("v0",), ("v11999",), ("other",)], "f string")
    hot = F.array_position(indicators("f", names), F.lit(1.0))
    assert [r[0] for r in frame.select(hot).collect()] == [1, 12_000, 0]


def test_vectors_and_assignments_are_not_broadcast(spark, points, monkeypatch):
    """Their files are small however many rows they hold."""
    _, frame = points
    assigned = frame.select("conn_id", (F.col("conn_id") % 3).cast("int").alias("cluster"))
    plans = []

    def written(df, *_):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(spread, "materialize", written)
    assert spread.mahalanobis_distance(frame, assigned).count() == frame.count()
    assert plans[0].count("BroadcastHashJoin") == 1  # the clusters' means
    assert "SortMergeJoin" in plans[0]


def test_no_task_reads_many_files_of_vectors(spark, monkeypatch):
    """However small the files are, and however many, for the caller's own settings stay as they are."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(detector, "ROWS_PER_FILE", 1)
    conns = spark.range(0, 300, 1, 1).select(F.col("id").alias("conn_id"), F.col("id").cast("double").alias("x"))
    vectors = detector.vectorise(spark, conns, FeatureModel(["x"], []))
    held = vectors.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert held[0] <= 4 and held[1] == 300
    assert vectors.join(conns, "conn_id").count() == 300
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_arrays_are_made_from_the_written_vectors(spark):
    """Arrays of mostly zeros take longer to write than to make."""
    conns = spark.range(0, 20, 1, 1).select(F.col("id").alias("conn_id"), F.col("id").cast("double").alias("x"))
    vectors = detector.vectorise(spark, conns, FeatureModel(["x"], []))
    assert spark.read.parquet(*vectors.inputFiles()).columns == ["conn_id", "features_sparse"]
    assert {r.conn_id: r.features for r in vectors.collect()} == {i: [float(i)] for i in range(20)}
