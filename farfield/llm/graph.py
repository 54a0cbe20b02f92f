"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.session import cut_lineage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every vertex at the smallest vertex around it."""
    if larger_only:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``links (a, b)``.

    The component is its smallest vertex.  Rounds of alternating star
    contractions run until nothing changes, about the logarithm of the longest
    path.  No vertex gathers its neighbours in one task: minima are
    pre-aggregated and joined back.  Rows with a null end are ignored.
    """
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        links = cut_lineage(_to_smallest(_to_smallest(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return ends.union(links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
