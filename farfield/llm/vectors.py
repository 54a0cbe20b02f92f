"""Tables of embeddings as numpy tiles that Spark deals out to tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.session import cut_lineage

TILE_ROWS = 4096


def usable_vectors(table: DataFrame, *more: Column) -> DataFrame:
    """``(vec_id, v)`` and the columns ``more`` of the rows that take part in comparisons, ``v`` in double precision.

    Left out: rows without an id, null or empty vectors, and vectors with a null or
    non-finite component.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"), *more)
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return rows.where("vec_id is not null and size(v) > 0").where(~F.exists("v", odd))


def each_length(vectors: DataFrame) -> list[DataFrame]:
    """The vectors of each length apart, as only equally long ones can be compared."""
    lengths = [n for n, in vectors.select(F.size("v")).distinct().collect()]
    return [vectors.where(F.size("v") == n) for n in sorted(lengths) or [0]]


def matrix(column: pa.Array) -> np.ndarray:
    """One row for each list of the column; all lists have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Orthogonal axes of all prepared vectors, the ones with most weight first.

    Each task sends its sums of products, added up by Spark, so the driver gets
    one square matrix however many rows there are.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = prepare(matrix(batch.column(0)))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = vectors.select("v").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value"))
    sums = np.array([value for _, value in sorted(map(tuple, sums.collect()))])
    side = int(np.sqrt(len(sums)))
    return np.linalg.eigh(sums.reshape(side, side))[1][:, ::-1] if side else np.zeros((0, 0))


def in_tiles(vectors: DataFrame, by_length: bool = False) -> tuple[DataFrame, int]:
    """Pack the vectors into rows ``(tile, ids, data)`` of about ``TILE_ROWS`` vectors.

    Tiles are numbered from 0; also returns how many numbers there are.
    ``by_length`` puts the longest vectors into the first tiles.
    """
    tiles = -(-vectors.count() // TILE_ROWS) or 1
    if by_length:
        length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
        dealt = vectors.repartitionByRange(tiles, length.desc(), F.col("vec_id"))
    else:
        dealt = vectors.repartition(tiles)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), matrix(b.column(1))) for b in batches if b.num_rows]
        if parts:
            ids, data = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()]), pa.array([ids.tobytes()]), pa.array([data.tobytes()])],
                ["tile", "ids", "data"],
            )

    packs = cut_lineage(dealt.select("vec_id", "v").mapInArrow(packed, "tile long, ids binary, data binary"))
    return packs, packs.agg(F.max("tile")).first()[0] + 1 if packs.take(1) else 0


def numbers(count: int) -> Column:
    """The tile numbers below ``count`` as an array, 0 at least."""
    return F.sequence(F.lit(0).cast("long"), F.lit(max(count - 1, 0)).cast("long"))


def unpacked(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(data, np.float64).reshape(len(ids), -1)
