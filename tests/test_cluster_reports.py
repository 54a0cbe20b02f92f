"""Contingency reports, thresholds and k selection on hand-made tables."""

from __future__ import annotations

import math

import pytest

from farfield.operators import anomaly, contingency


@pytest.fixture()
def assigned(spark):
    rows = [(0, "a"), (0, "a"), (0, "b"), (0, "b"), (1, "a"), (1, "a"), (1, "a"), (1, "a"), (2, None)]
    return spark.createDataFrame(rows, "cluster int, label_key string")


def test_entropy_and_weighted_score(assigned):
    counts = contingency.cluster_label_counts(assigned)
    ent = {r.cluster: (r.n, r.entropy) for r in contingency.cluster_entropy(counts).collect()}
    assert ent[0][0] == 4 and ent[0][1] == pytest.approx(math.log(2))
    assert ent[1] == (4, 0.0)
    assert 2 not in ent
    w = contingency.weighted_entropy(contingency.cluster_entropy(counts)).first()
    assert w.n == 8 and w.score == pytest.approx(0.346574, abs=1e-6)


def test_weighted_entropy_empty_is_null(spark):
    empty = spark.createDataFrame([], "cluster int, n long, entropy double")
    row = contingency.weighted_entropy(empty).first()
    assert row.n == 0 and row.score is None


def test_rankings_and_dominant_labels(assigned):
    counts = contingency.cluster_label_counts(assigned)
    ranked = {(r.cluster, r.label): r.rank for r in contingency.cluster_label_ranked(counts).collect()}
    assert ranked[(0, "a")] == 1 and ranked[(0, "b")] == 2 and ranked[(2, None)] == 1
    dom = {r.cluster: (r.label, r["count"], r.share) for r in contingency.cluster_dominant_label(counts).collect()}
    assert dom == {0: ("a", 2, 0.5), 1: ("a", 4, 1.0)}
    per_label = {r.label: r.clusters for r in contingency.clusters_per_label(counts).collect()}
    assert per_label == {"a": 2, "b": 1}
    per_cluster = {r.cluster: r.labels for r in contingency.labels_per_cluster(counts, 2).collect()}
    assert per_cluster == {0: 2, 1: 1}
    s = contingency.label_spread_summary(counts, 2).first()
    assert (s.max_clusters, s.spread_label, s.max_labels, s.mixed_cluster) == (2, "a", 2, 0)
    report = {r.cluster: r for r in contingency.cluster_purity_report(counts, 2).collect()}
    assert report[2].size == 1 and report[2].labelled == 0 and report[2].dominant_label is None
    assert report[0].labels_10 == 2 and report[0].entropy == pytest.approx(math.log(2))


def test_spread_summary_nothing_labelled(spark):
    counts = spark.createDataFrame([(0, None, 3)], "cluster int, label string, count long")
    s = contingency.label_spread_summary(counts).first()
    assert (s.max_clusters, s.spread_label, s.max_labels, s.mixed_cluster) == (None, None, None, None)


def test_threshold_counts_duplicates(spark):
    d = spark.createDataFrame([(i, x) for i, x in enumerate([9.0, 4.0, 4.0, 4.0, 1.0, None])],
                              "conn_id long, distance double")
    assert anomaly.threshold_value(d, 2) == 4.0
    assert anomaly.flag(d, 4.0).count() == 4
    assert anomaly.threshold_value(d, 100) == 1.0
    assert anomaly.flag(d, 1.0).count() == 5
    none = spark.createDataFrame([], "conn_id long, distance double")
    assert anomaly.threshold_value(none, 100) is None


def test_top_anomalies_breaks_ties_by_key(spark):
    d = spark.createDataFrame([(5, 0, 4.0), (3, 1, 4.0), (1, 0, 9.0), (2, 0, 1.0)],
                              "conn_id long, cluster int, distance double")
    got = [(r.conn_id, r.rank) for r in anomaly.top_anomalies(d, 3).collect()]
    assert got == [(1, 1), (3, 2), (5, 3)]


def test_approx_threshold_within_rank_band(spark):
    n = 20000
    d = spark.range(n).selectExpr("id AS conn_id", "CAST((id * 7919) % 20011 AS DOUBLE) AS distance")
    t = anomaly.approx_anomaly_threshold(d, 0.99, 0.001).first().threshold
    values = sorted(r.distance for r in d.collect())
    share = sum(1 for v in values if v <= t) / n
    assert abs(share - 0.99) <= 0.001


SCORES = [(0, k, s) for k, s in zip(range(2, 8), [100.0, 60.0, 30.0, 10.0, 9.0, 8.0])]


def test_feature_means_match_pandas(spark):
    rows = [(0, 1, None), (0, 3, 2.0), (1, 5, 4.0), (1, None, 6.0)]
    df = spark.createDataFrame(rows, "cluster int, a int, b double")
    got = {(r.cluster, r.field): (r.mean, r.n) for r in contingency.cluster_feature_means(df, ["a", "b"]).collect()}
    assert got == {(0, "a"): (2.0, 2), (0, "b"): (2.0, 1), (1, "a"): (5.0, 1), (1, "b"): (5.0, 2)}
