"""Feature vectors match plain SQL and hand-computed fixtures."""

from __future__ import annotations

import os
import re
import statistics

import pytest
from conftest import assert_same, duck

from farfield.plans import features, jobs
from farfield.schema import NUMERIC_FIELDS

CASES = [
    (jobs.run_index_categories, features.INDEX_CATEGORIES_SQL),
    (jobs.run_one_hot_encode, features.ONE_HOT_ENCODE_SQL),
    (jobs.run_assemble_features, features.ASSEMBLE_FEATURES_SQL),
    (jobs.run_standard_scale, features.STANDARD_SCALE_SQL),
    (jobs.run_mixed_features, features.MIXED_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_features_match_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root), sql)


def test_category_ties_and_last_value(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate("bbaac")], "conn_id long, c string")
    voc = {r["value"]: r["index"] for r in features.vocabulary(df, ["c"]).collect()}
    assert voc == {"a": 0, "b": 1, "c": 2}
    enc = {r.conn_id: r.vector for r in features.one_hot_encode(df, fields=["c"]).collect()}
    assert enc[2] == [1.0, 0.0] and enc[0] == [0.0, 1.0] and enc[4] == [0.0, 0.0]


def test_scaling_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0)],
                               "conn_id long, x double, y double")
    model = features.fit_feature_model(df, numeric=["x", "y"], categorical=[])
    got = {r.conn_id: r.features for r in model.transform(df).collect()}
    assert got == {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [3.0, 0.0]}


def test_model_round_trip(spark, sf0001, tmp_path):
    conns = spark.read.parquet(f"{sf0001}/conn_log.parquet").dropDuplicates(["conn_id"])
    model = features.fit_feature_model(conns)
    model.save(spark, str(tmp_path / "m"))
    again = features.FeatureModel.load(spark, str(tmp_path / "m"))
    assert again.vocab == model.vocab
    assert again.deviations == pytest.approx(model.deviations)


def test_unseen_values_encode_as_zeros(spark):
    model = features.FeatureModel.from_tables(
        ["x"], ["c"], [{"field": "c", "value": v, "index": i} for i, v in enumerate("abc")],
        [2.0, 0.5, 0.0],
    )
    df = spark.createDataFrame([(1, 4.0, "a"), (2, 4.0, "z"), (3, 4.0, "c"), (4, None, "a")],
                               "conn_id long, x double, c string")
    got = {r.conn_id: r.features for r in model.transform(df).collect()}
    assert got == {1: [2.0, 2.0, 0.0], 2: [2.0, 0.0, 0.0], 3: [2.0, 0.0, 0.0]}


def test_deviations_of_indicators_follow_from_counts(spark, monkeypatch):
    measured = []
    monkeypatch.setattr(features, "_numeric_deviations", lambda rows, names: measured.append(names) or [1.0])
    rows = [(float(i), "abbcccc"[i % 7]) for i in range(23)]
    conns = spark.createDataFrame(rows, "x double, f string")
    model = features.fit_feature_model(conns, ["x"], ["f"])
    assert measured == [["x"]]
    slots = [[float(value == slot) for _, value in rows] for slot in model.slots("f")]
    assert model.deviations[1:] == pytest.approx([statistics.stdev(s) for s in slots], rel=1e-14)
