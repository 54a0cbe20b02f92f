"""Attack episodes, host histories, learned categories, Gaussian mixtures and scored deliveries."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from conftest import assert_same, duck
from pyspark.sql import functions as F

from farfield.operators import episodes, traffic
from farfield.plans import deliveries, jobs
from farfield.plans.detector import Detector, score_connections

START = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)


def test_reports_match_sql(spark, odd):
    con = duck(odd)
    assert_same(jobs.run_host_history_features(spark, odd), con, traffic.HOST_HISTORY_FEATURES_SQL)
    assert_same(jobs.run_attack_episodes(spark, odd), con, episodes.ATTACK_EPISODES_SQL)


def test_episodes_end_after_the_gap(spark):
    # Made-up attacks, in seconds: exactly the gap apart, one second more, and on an unknown host.
    rows = [("a", 0, "Smurf.", "x", None), ("a", 10, "smurf", "y", 5), ("a", 21, "smurf", "x", None), ("a", 5, "normal.", "x", 1), (None, 3, "neptune.", None, 7)]
    rows = [(host, START + datetime.timedelta(seconds=s), *rest) for host, s, *rest in rows]
    frame = spark.createDataFrame(rows, "dst_host string, start_ts timestamp, label string, service string, src_bytes long")
    found = episodes.attack_episodes(frame, 10).select("dst_host", "label", F.second("first_start"), F.second("last_start"), "connections", "services", "src_bytes")
    want = [("a", "smurf", 0, 10, 2, 2, 5), ("a", "smurf", 21, 21, 1, 1, None), (None, "neptune", 3, 3, 1, 0, 7)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("slice_rows", [5, 7, 1000])
def test_histories_equal_counting(spark, slice_rows):
    # Made-up connections, several of which start at the same moment.
    draw = random.Random(3)
    rows = [(i, START + datetime.timedelta(seconds=draw.randrange(40)), draw.choice(["a", "a", "b", None]), draw.choice(["x", "y", None]), draw.choice(["SF", "S1", "REJ"])) for i in range(120)]
    frame = spark.createDataFrame(rows, "conn_id long, start_ts timestamp, dst_host string, service string, flag string")
    found = {r.conn_id: r for r in traffic.host_history_features(frame, 5, slice_rows).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    for at, (i, _, host, service, _) in enumerate(ordered):
        before = ordered[max(0, at - 5) : at]
        of_host, of_service = [r for r in before if r[2] == host], [r for r in before if r[3] == service]
        share = lambda part, whole: sum(map(part, whole)) / len(whole) if whole else 0
        assert found[i].dst_host_count == (len(of_host) if host else None)
        assert found[i].dst_host_srv_count == (len(of_service) if service else None)
        assert found[i].dst_host_diff_srv_rate == (share(lambda r: r[3] != service, of_host) if host and service else None)
        assert found[i].dst_host_srv_diff_host_rate == (share(lambda r: r[2] != host, of_service) if host and service else None)
        assert found[i].dst_host_serror_rate == (share(lambda r: r[4] == "S1", of_host) if host else None)
        assert found[i].dst_host_srv_rerror_rate == (share(lambda r: r[4] == "REJ", of_service) if service else None)


def test_categories_of_later_connections(spark, sf001, tmp_path):
    out = str(tmp_path)
    predicted = jobs.run_classify_attacks(spark, sf001, out=out)
    outcome = spark.read.parquet(f"{out}/outcome")
    known = outcome.where("actual is not null")
    right, total = known.agg(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("connections"))), F.sum("connections")).first()
    assert right >= 0.98 * total
    assert predicted.count() == outcome.agg(F.sum("connections")).first()[0]
    assert predicted.where("predicted is null").isEmpty()
