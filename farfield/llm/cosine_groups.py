"""Vectors that point in almost the same direction, found exactly.

All vectors are compared, tile by tile.  They are turned onto their principal
axes, so that a few leading dimensions hold most of each product.  What the
others can still add is bounded by the norms of the two remainders; a pair is
dropped as soon as its cosine cannot reach the threshold.  Only the few pairs
left are computed in full, in double precision.

Work grows with the square of the number of vectors, at a few operations a
pair.  Tiles report the number of links of each vector and just enough links to
connect them, never all pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.llm.graph import connected_components
from farfield.llm.vectors import each_length, in_tiles, numbers, principal_axes, unpacked, usable_vectors
from farfield.session import cut_lineage
from farfield.sources.tables import read_table

STRIP = 512
PAIRS_AT_ONCE = 1 << 16
# Each task compares several pairs of tiles once there are more than so many for each tile.
TASKS_A_TILE = 16
# Allowance for single-precision sums in the bounds.
SLACK = 1e-4


def _unit(rows: np.ndarray) -> np.ndarray:
    scale = np.abs(rows).max(1, keepdims=True)
    rows = rows / np.where(scale > 0, scale, 1)
    return rows / np.maximum(np.sqrt((rows * rows).sum(1, keepdims=True)), 1e-300)


def _leading(turned: np.ndarray, start: int, end: int) -> np.ndarray:
    """Columns ``start`` to ``end`` and the norm of all later ones."""
    rest = np.sqrt((turned[:, end:] ** 2).sum(1, keepdims=True))
    return np.hstack([turned[:, start:end], rest]).astype(np.float32)


def _links(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float, same: bool):
    """Index pairs of unit vectors with a cosine of ``least`` or more, in pieces."""
    steps = sorted({max(1, len(axes) // 4), max(1, len(axes) // 2), len(axes)})
    turned = a @ axes, b @ axes
    bounds = [[_leading(x, start, end) for x in turned] for start, end in zip([0, *steps], steps)]
    for top in range(0, len(a), STRIP):
        first, second = bounds[0]
        reach = first[top : top + STRIP] @ second.T
        rows, columns = np.nonzero(reach >= least - SLACK)
        rows += top
        if same:
            rows, columns = rows[rows < columns], columns[rows < columns]
        for k in range(0, len(rows), PAIRS_AT_ONCE):
            i, j = rows[k : k + PAIRS_AT_ONCE], columns[k : k + PAIRS_AT_ONCE]
            so_far = np.einsum("ij,ij->i", first[i, :-1], second[j, :-1])
            for one, other in bounds[1:-1]:
                so_far += np.einsum("ij,ij->i", one[i, :-1], other[j, :-1])
                keep = so_far + one[i, -1] * other[j, -1] >= least - SLACK
                i, j, so_far = i[keep], j[keep], so_far[keep]
            keep = np.einsum("ij,ij->i", a[i], b[j]) >= least
            yield i[keep], j[keep]


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Positions of links that connect as much as all links do."""
    root, kept = np.arange(n), []
    left = np.arange(len(a))
    while len(left):  # each round, every group takes one link to a smaller group
        one, other = root[a[left]], root[b[left]]
        left, one, other = (x[one != other] for x in (left, one, other))
        high, low = np.maximum(one, other), np.minimum(one, other)
        high, at = np.unique(high, return_index=True)
        kept.append(left[at])
        parent = np.arange(n)
        parent[high] = low[at]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]
    return np.concatenate(kept) if kept else left


def _linked(vectors: DataFrame, least: float) -> DataFrame:
    """``(a, b, links)`` of vectors of one length: each one's number of links, and links that connect as all do."""
    axes = principal_axes(vectors, _unit)
    tiles, count = in_tiles(vectors)

    def compared(group: pa.Table) -> pa.Table:
        packs = [unpacked(*row.values()) for row in group.select(["ids", "data"]).to_pylist()]
        (ids, a), (others, b) = packs[0], packs[-1]
        same = len(packs) == 1
        everyone = ids if same else np.concatenate([ids, others])
        links = np.zeros(len(everyone), np.int64)
        found = [np.zeros((2, 0), np.int64)]
        for i, j in _links(_unit(a), _unit(b), axes, least, same):
            j = j if same else j + len(ids)
            i, j = i[everyone[i] != everyone[j]], j[everyone[i] != everyone[j]]
            links += np.bincount(i, minlength=len(links)) + np.bincount(j, minlength=len(links))
            found.append(np.stack([i, j])[:, _spanning(i, j, len(everyone))])
        i, j = np.concatenate(found, axis=1)
        tree = _spanning(i, j, len(everyone))
        linked = np.flatnonzero(links)
        return pa.table(
            {
                "a": np.concatenate([everyone[linked], everyone[i[tree]]]),
                "b": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(everyone[j[tree]])]),
                "links": np.concatenate([links[linked], np.zeros(len(tree), np.int64)]),
            }
        )

    pairs = tiles.withColumn("other", F.explode(numbers(count))).select(
        F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"), "ids", "data"
    )
    pairs = pairs.repartition(max(1, min(count * (count + 1) // 2, TASKS_A_TILE * count)), "tile_a", "tile_b")
    return cut_lineage(pairs.groupBy("tile_a", "tile_b").applyInArrow(compared, "a long, b long, links long"))


def similar_vectors(table: DataFrame, least: float = 0.95) -> DataFrame:
    """Group vectors linked by a cosine of ``least`` or more.

    ``table`` needs ``vec_id`` (long) and ``embedding`` (array of numbers); other
    columns are ignored.  Returns one row per input row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest ``vec_id``
    that links reach, itself included) and ``kept`` (whether that is itself).
    Vectors that are null, empty or zero, or that hold null or non-finite components, link
    with nothing; others link only with vectors of their own length.  Rows that repeat a ``vec_id``
    are versions of one vector: they are not linked with each other, and they
    share links and component.  A row without a ``vec_id`` has no links and a
    null component.
    """
    vectors = usable_vectors(table).where(F.exists("v", lambda x: x != 0))
    found = reduce(DataFrame.union, [_linked(part, least) for part in each_length(vectors)])
    groups = connected_components(found.where("b is not null"))
    links = found.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "vec_id")
    return (
        table.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(links, F.col("vec_id") == F.col("linked"), "left")
        .join(groups, F.col("vec_id") == F.col("vertex"), "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )


def group_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return similar_vectors(read_table(spark, root, "embeddings"))
