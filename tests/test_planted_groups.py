"""Clusterings, searches and detectors on connections that fall into three groups."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from farfield.operators.contingency import cluster_sizes
from farfield.plans import detector, explain, jobs, projection, spread, sweeps
from farfield.plans.features import FeatureModel, fit_feature_model
from farfield.schema import CONN_LOG_SCHEMA, NUMERIC_FIELDS
from farfield.sources import tables

GROUPS = [("tcp", "http", "SF", "normal."), ("icmp", "ecr_i", "SF", "smurf."), ("tcp", "private", "S0", "neptune.")]
EACH = 40


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """A folder with a connection log of three clear groups, made up for the test."""
    draw, rows = np.random.default_rng(4), []
    for i in range(3 * EACH):
        group = i % 3
        row = {f.name: 0 if f.dataType.typeName() in ("integer", "long") else 0.0 for f in CONN_LOG_SCHEMA}
        row |= dict(zip(["protocol_type", "service", "flag", "label"], GROUPS[group]))
        at = datetime.datetime(2026, 5, 10 + 10 * (i % 2), tzinfo=datetime.timezone.utc)
        row |= {"conn_id": i, "start_ts": at, "received_ts": at, "dst_host": "h", "duration": int(draw.integers(1, 4))}
        row |= {"src_bytes": 100_000 * group + int(draw.integers(1, 90)), "count": 200 * group + int(draw.integers(1, 9))}
        rows.append(tuple(row[f.name] for f in CONN_LOG_SCHEMA))
    root = str(tmp_path_factory.mktemp("planted"))
    spark.createDataFrame(rows, CONN_LOG_SCHEMA).write.parquet(f"{root}/conn_log.parquet")
    return root


@pytest.fixture(scope="module")
def vectors(spark, planted):
    return jobs._vectors(spark, planted)


@pytest.mark.parametrize("job", [jobs.run_kmeans_mixed, jobs.run_kmeans_cosine, jobs.run_kmeans_bisecting])
def test_models_find_the_groups(spark, planted, vectors, job):
    found = job(spark, planted, k=3).collect()
    assert [r["size"] for r in found] == [EACH] * 3
    features = {r.conn_id % 3: [] for r in vectors[1].collect()}
    for row in vectors[1].collect():
        features[row.conn_id % 3].append(row.features)
    if job is not jobs.run_kmeans_cosine:  # cosine centres are means of unit vectors
        want = sorted(np.mean(rows, axis=0).round(6).tolist() for rows in features.values())
        assert sorted(np.round(r.center, 6).tolist() for r in found) == want


def test_raw_models_find_the_groups(spark, planted):
    assert len({(r.conn_id % 3, r.cluster) for r in jobs.run_kmeans_formula(spark, planted, k=3).collect()}) == 3
    report = jobs.run_kmeans_baseline_report(spark, planted).collect()
    assert sorted((r.label, r["count"]) for r in report) == [("neptune", EACH), ("normal", EACH), ("smurf", EACH)]
    centres = jobs.run_cluster_centers(spark, planted, k=3)
    assert centres.columns == ["cluster", "center"] and centres.count() == 3


def test_counts_of_several_models(spark, vectors):
    table = vectors[1]
    labels = ["neptune", "normal", "smurf"]
    found = sweeps.contingency_sweep(spark, table, [2, 3]).collect()
    assert sum(r["count"] for r in found) == 2 * 3 * EACH
    assert sorted((r.label, r["count"]) for r in found if r.k == 3) == [(label, EACH) for label in labels]
    models = [("one", "kmeans", "euclidean", 3), ("two", "kmeans", "cosine", 3), ("three", "bisecting", "euclidean", 3)]
    found = sweeps.compare_models(spark, table, models).collect()
    assert sorted((r.model, r.label, r["count"]) for r in found) == sorted((m[0], label, EACH) for m in models for label in labels)


def test_mahalanobis_distance_equals_numpy(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(0, 1, (90, 5)) @ draw.normal(0, 1, (5, 5))
    x[:, 4] = x[:, 3]  # equal fields
    cluster = [None if i % 10 == 9 else 7 if i == 0 else i % 3 for i in range(90)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "conn_id long, features array<double>")
    assigned = spark.createDataFrame([*enumerate(cluster), (900, 1)], "conn_id long, cluster int")
    found = {r.conn_id: r.distance for r in spread.mahalanobis_distance(vectors, assigned).collect()}
    used = [i for i, c in enumerate(cluster) if c is not None]
    apart = np.array([x[i] - np.mean([x[j] for j in used if cluster[j] == cluster[i]], axis=0) for i in used])
    inverse = np.linalg.inv(apart.T @ apart / len(used) + 0.001 * np.eye(5))
    assert sorted(found) == used and found[0] == 0
    assert [found[i] for i in used] == pytest.approx(np.einsum("ij,jk,ik->i", apart, inverse, apart).tolist())
    assert np.mean(list(found.values())) <= 5


def test_explanations_split_the_distance(spark):
    model = FeatureModel(["duration", "src_bytes"], ["service"], {"service": ["http", "smtp", "x"]})
    rows = [(1, 3, 4, "smtp"), (2, 0, 0, "http"), (3, 1, 1, "x"), (4, None, 1, "x"), (5, 9, 9, "x")]
    conns = spark.createDataFrame(rows, "conn_id long, duration int, src_bytes int, service string")
    centres = spark.createDataFrame([(0, [0.0, 0.0, 1.0, 0.0]), (1, [100.0] * 4)], "cluster int, center array<double>")
    flagged = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 99)], "conn_id long")
    found = sorted(map(tuple, explain.explain_anomalies(conns, flagged, centres, model).collect()))
    third = pytest.approx(1 / 3)
    assert found == [
        (1, 0, "duration", pytest.approx(9 / 27), 2), (1, 0, "service", pytest.approx(2 / 27), 3), (1, 0, "src_bytes", pytest.approx(16 / 27), 1),
        (3, 0, "duration", third, 1), (3, 0, "service", third, 2), (3, 0, "src_bytes", third, 3),
    ]


def test_cluster_sizes_and_projection(spark):
    assigned = spark.createDataFrame([(1, 0), (2, 0), (3, 5)], "conn_id long, cluster int")
    assert sorted(map(tuple, cluster_sizes(assigned).collect())) == [(0, 2), (5, 1)]
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [0.0, 1.0]), (3, 1, [2.0, 3.0])]
    frame = spark.createDataFrame(rows, "conn_id long, cluster int, features array<double>")
    one, two, both = (np.array([r.x, r.y, r.z]) for r in projection.project_3d(frame, 2).orderBy("conn_id").collect())
    assert both == pytest.approx(2 * one + 3 * two) and np.linalg.matrix_rank([one, two]) == 2
    assert len(NUMERIC_FIELDS) == 38
