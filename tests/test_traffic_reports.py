"""Traffic windows, field separation and the attack breakdown against plain SQL and by hand."""

from __future__ import annotations

import datetime
import random

import pytest
from conftest import assert_same, duck

from farfield.operators import breakdown, separation, traffic
from farfield.plans import jobs
from farfield.schema import NUMERIC_FIELDS

START = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reports_match_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    con = duck(root)
    assert_same(jobs.run_traffic_window_features(spark, root), con, traffic.TRAFFIC_WINDOW_FEATURES_SQL)
    assert_same(jobs.run_attack_field_separation(spark, root), con, separation.ATTACK_FIELD_SEPARATION_SQL)
    assert_same(jobs.run_attack_breakdown(spark, root), con, breakdown.ATTACK_BREAKDOWN_SQL)


@pytest.mark.parametrize("slice_seconds", [2, 3, 30])
def test_windows_of_a_flooded_host_equal_counting(spark, slice_seconds):
    # Made-up connections: one host is flooded, many start at the same moment or exactly a window apart.
    draw = random.Random(5)
    rows = [
        (i, START + datetime.timedelta(microseconds=draw.choice([0, 1, 999_999]) + 1_000_000 * draw.randrange(9)),
         draw.choice(["flooded"] * 8 + ["other", None]), draw.choice(["http", "smtp", None]), draw.choice(["SF", "S0", "REJ", "S3"]))
        for i in range(300)
    ]
    frame = spark.createDataFrame(rows, "conn_id long, start_ts timestamp, dst_host string, service string, flag string")
    found = {r.conn_id: tuple(r)[1:] for r in traffic.traffic_window_features(frame, 2, slice_seconds).collect()}
    for i, at, host, service, _ in rows:
        near = [r for r in rows if datetime.timedelta() <= at - r[1] <= datetime.timedelta(seconds=2)]
        of_host, of_service = [r for r in near if r[2] == host], [r for r in near if r[3] == service]
        share = lambda part, whole: sum(map(part, whole)) / len(whole)
        syn, rej = (lambda r: r[4] in ("S0", "S3")), (lambda r: r[4] == "REJ")
        same = share(lambda r: r[3] == service, of_host)
        want = (
            len(of_host) if host else None, len(of_service) if service else None,
            share(syn, of_host) if host else None, share(syn, of_service) if service else None,
            share(rej, of_host) if host else None, share(rej, of_service) if service else None,
            same if host and service else None, 1 - same if host and service else None,
            share(lambda r: r[2] != host, of_service) if host and service else None,
        )
        assert found[i] == pytest.approx(want), rows[i]


def test_separation_counts_ties_half(spark):
    values = [("smurf.", 1), ("SMURF", 3), ("normal.", 1), ("normal", 2), ("odd.", None), (None, 9), ("smurf.", None)]
    big = 2**60  # whole numbers that are equal as doubles
    rows = [(label, v, None if v is None else big + v) for label, v in values]
    frame = spark.createDataFrame(rows, "label string, duration int, src_bytes long")
    others = {f: None for f in NUMERIC_FIELDS if f not in ("duration", "src_bytes")}
    from pyspark.sql import functions as F

    frame = frame.withColumns({f: F.lit(v).cast("double" if "rate" in f else "int") for f, v in others.items()})
    found = {(r.label, r.field): tuple(r)[2:] for r in separation.attack_field_separation(frame).collect()}
    assert len(found) == 2 * len(NUMERIC_FIELDS)
    assert found["smurf", "duration"] == found["smurf", "src_bytes"] == (2, 2, 0.625)
    assert found["odd", "duration"] == (0, 2, None) and found["smurf", "land"] == (0, 0, None)


def test_flagged_hosts(spark):
    at = lambda minutes: START + datetime.timedelta(minutes=minutes)
    rows = [(1, at(0), "a"), (2, at(59), "a"), (3, at(60), "a"), (4, at(1), None), (5, at(2), None), (6, at(3), "b")]
    conns = spark.createDataFrame(rows, "conn_id long, start_ts timestamp, dst_host string")
    flagged = spark.createDataFrame([(1,), (1,), (3,), (5,), (77,)], "conn_id long")
    found = breakdown.flagged_host_summary(conns, flagged).selectExpr("dst_host", "hour(hour)", "flagged", "connections").collect()
    assert sorted(map(tuple, found), key=repr) == [("a", 0, 1, 2), ("a", 1, 1, 1), (None, 0, 1, 2)]
