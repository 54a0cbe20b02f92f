"""Exact top-k search by inner product.

Vectors are tiled by descending length and turned onto their singular axes.  For
each query, a tile is worked through from its longest vector on: the product of
the leading dimensions plus, by Cauchy and Schwarz, the product of the remaining
lengths bounds the full product, and vectors that cannot enter the k best
are skipped.  Products that count are computed in whole numbers.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farfield.llm.vectors import each_length, in_tiles, numbers, principal_axes, unpacked, usable_vectors
from farfield.sources.tables import read_table

FIRST = 256
STEP = 1024
PAIRS_AT_ONCE = 1 << 16
# Each task searches several tiles for several queries once there are more than so many pairs for each tile.
TASKS_A_TILE = 16


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best, the smaller id first among equals."""
    order = np.lexsort((ids, -scores, query))
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


def _search(q_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, axes: np.ndarray, k: int):
    """The ``k`` best rows for each query: query positions, row ids and products."""
    length = np.sqrt((rows.astype(float) ** 2).sum(1))
    order = np.argsort(-length, kind="stable")
    ids, rows, length = ids[order], rows[order], length[order]
    cut = max(1, len(axes) // 4)
    turned = [x.astype(float) @ axes for x in (queries, rows)]
    leading = [np.hstack([x[:, :cut], np.sqrt((x[:, cut:] ** 2).sum(1, keepdims=True))]) for x in turned]
    q_length = np.sqrt((queries.astype(float) ** 2).sum(1))

    scores = queries @ rows[:FIRST].T
    query, row = np.nonzero(q_ids[:, None] != ids[None, :FIRST])
    found = query, ids[row], scores[query, row]
    for start in range(FIRST, len(rows) + STEP, STEP):
        best = _best(*found, k)
        found = tuple(x[best] for x in found)
        if start >= len(rows):
            break
        full = np.bincount(found[0], minlength=len(queries)) >= k
        worst = np.full(len(queries), np.inf)
        np.minimum.at(worst, found[0], found[2])
        worst[~full] = -np.inf
        slack = 1e-9 * q_length * length[start] + 1e-6
        if (q_length * length[start] + slack < worst).all():
            break
        reach = leading[0] @ leading[1][start : start + STEP].T
        query, row = np.nonzero(reach >= (worst - slack)[:, None])
        row += start
        for at in range(0, len(query), PAIRS_AT_ONCE):
            i, j = query[at : at + PAIRS_AT_ONCE], row[at : at + PAIRS_AT_ONCE]
            products = np.einsum("ij,ij->i", queries[i], rows[j])
            keep = (products >= worst[i]) & (q_ids[i] != ids[j])
            found = tuple(np.concatenate(x) for x in zip(found, (i[keep], ids[j[keep]], products[keep])))
    return found


def _best_of_tiles(vectors: DataFrame, k: int) -> DataFrame:
    """The best rows that each query finds in each tile, for vectors of one length."""
    axes = principal_axes(vectors, lambda rows: rows)
    tiles, count = in_tiles(vectors, by_length=True)
    queries, blocks = in_tiles(vectors.where("is_query"))
    block, tile = (F.explode(numbers(n)) for n in (blocks, count))

    def searched(group: pa.Table) -> pa.Table:
        packs = {row.pop("asks"): unpacked(row["ids"], row["data"]) for row in group.to_pylist()}
        if len(packs) < 2:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_row", "query_id", "vec_id", "score")})
        (q_ids, asked), (ids, rows) = packs[True], packs[False]
        query, near, scores = _search(q_ids, asked.astype(np.int64), ids, rows.astype(np.int64), axes, k)
        number = group.column("block")[0].as_py() << 32
        return pa.table({"query_row": query + number, "query_id": q_ids[query], "vec_id": near, "score": scores})

    met = tiles.select("tile", block.alias("block"), F.lit(False).alias("asks"), "ids", "data").union(
        queries.select(tile.alias("tile"), F.col("tile").alias("block"), F.lit(True).alias("asks"), "ids", "data")
    )
    met = met.repartition(max(1, min(count * blocks, TASKS_A_TILE * count)), "tile", "block").groupBy("tile", "block")
    return met.applyInArrow(searched, "query_row long, query_id long, vec_id long, score long")


def top_products(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    Each component ``x`` counts as ``floor(scale * x)``.  Queries are the rows of
    ``table (vec_id, embedding)`` for which ``is_query`` holds; all rows but the
    query's own are candidates.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties in favour of the smaller ``vec_id``.  Vectors
    that are null or empty, or that hold null or non-finite components, take no part; nor do rows
    without an id.  Only vectors as long as the query are its candidates.  Rows that repeat a
    ``vec_id`` are candidates each, but not for queries with that id.
    """
    vectors = usable_vectors(table, is_query.alias("is_query"))
    vectors = vectors.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    parts = [_best_of_tiles(part, k).withColumn("part", F.lit(n)) for n, part in enumerate(each_length(vectors))]
    found = reduce(DataFrame.union, parts)
    order = Window.partitionBy("part", "query_row", "query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five largest products for every fiftieth vector, against the whole ``embeddings`` table."""
    return top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
