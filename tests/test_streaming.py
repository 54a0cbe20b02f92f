"""Streams give the batch result however they are split or restarted."""

from __future__ import annotations

import time

import pytest
from conftest import rows_of
from pyspark.sql import functions as F
from farfield.plans import detector, jobs
from farfield.sources import tables


def _deliver(spark, df, folder, parts):
    """Split ``df`` into ``parts`` Parquet deliveries inside ``folder``."""
    chunks = df.randomSplit([1.0] * parts, seed=3)
    for i, c in enumerate(chunks):
        c.write.parquet(f"{folder}/part-{i}")


def test_hourly_counts_match_batch(spark, sf001):
    got = jobs.run_stream_hourly_attack_counts(spark, sf001)
    conns = tables.connections(spark, sf001, ["start_ts", "protocol_type", "label"])
    from farfield.functions.labels import is_attack, label_key

    want = conns.groupBy(F.date_trunc("hour", "start_ts").alias("hour"), "protocol_type").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(is_attack(label_key("label"))).alias("attacks"),
    )
    assert rows_of(got.collect()) == rows_of(want.collect())


def _stop_after_first_batch(query) -> None:
    """Stop a stream that has more files to read."""
    until = time.time() + 120
    while not query.recentProgress and query.isActive and time.time() < until:
        time.sleep(0.1)
    query.stop()
    assert query.exception() is None and query.recentProgress


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    return detector.detect_anomalies(spark, tables.connections(spark, sf0001), k=4, n=30, max_iter=5).detector
