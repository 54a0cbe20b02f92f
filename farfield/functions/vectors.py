"""Distances between feature vectors and cluster centres.

Two shapes of work appear:

* distance from a row to **one** given centre (its assigned cluster): the
  centre arrives by a broadcast join on the cluster id and the distance is
  built-in arithmetic over the array elements (unrolled for short vectors,
  ``zip_with``/``aggregate`` for long ones), evaluated in the JVM;
* the **nearest** of k centres: k × d arithmetic per row.  Unrolled, that
  expression would exceed the JVM's method size for realistic k, so the
  search runs vectorised in NumPy over Arrow batches.  The centres travel
  with the function, which Spark broadcasts once it is large.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Scores (rows × k) that the nearest-centre search holds at a time.
MAX_SCORES = 4_000_000
# Above this many dimensions the per-row distance uses higher-order functions
# instead of an unrolled expression, whose generated code would outgrow the
# JVM's 64 KB method limit and fall back to interpretation anyway.
MAX_UNROLLED_DIMS = 64


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a: Column | str, b: Column | str, dims: int) -> Column:
    """Sum over ``dims`` elements of ``(a[i] - b[i])^2``."""
    a, b = _col(a), _col(b)
    if dims > MAX_UNROLLED_DIMS:
        return F.aggregate(
            F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v
        )
    total = F.lit(0.0)
    for i in range(dims):
        d = a.getItem(i) - b.getItem(i)
        total = total + d * d
    return total


def _dot(a: Column, b: Column, dims: int) -> Column:
    if dims > MAX_UNROLLED_DIMS:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)
    total = F.lit(0.0)
    for i in range(dims):
        total = total + a.getItem(i) * b.getItem(i)
    return total


def cosine_distance(a: Column | str, b: Column | str, dims: int) -> Column:
    """``1 - a.b / (|a| |b|)``; null when either vector is zero."""
    a, b = _col(a), _col(b)
    na = F.sqrt(_dot(a, a, dims))
    nb = F.sqrt(_dot(b, b, dims))
    return F.when((na > 0) & (nb > 0), F.lit(1.0) - _dot(a, b, dims) / (na * nb))


def is_nonzero(a: Column | str) -> Column:
    """True when the vector has a non-zero element."""
    return F.exists(_col(a), lambda x: x != F.lit(0.0))


def nearest_centre(
    features: Column | str,
    centres: list[tuple[int, list[float]]],
    metric: str = "euclidean",
) -> Column:
    """``struct<cluster int, distance double>`` of the nearest centre.

    ``centres`` are ``(cluster id, vector)`` pairs.  Euclidean distance is
    squared; cosine distance is ``1 - cos``.  Exact ties go to the smallest
    cluster id.  Under cosine a zero vector gets null fields.
    """
    if metric not in ("euclidean", "cosine"):
        raise ValueError(f"unknown metric {metric!r}")
    if not centres:
        raise ValueError("no centres")
    ordered = sorted(centres, key=lambda c: c[0])
    ids = np.array([c[0] for c in ordered], dtype=np.int32)
    mat = np.array([c[1] for c in ordered], dtype=np.float64)
    if metric == "cosine":
        norms = np.linalg.norm(mat, axis=1)
        if np.any(norms == 0):
            raise ValueError("a cosine centre is the zero vector")
        unit = mat / norms[:, None]
    else:
        unit = mat
    k, d = mat.shape
    norms = np.linalg.norm(mat, axis=1)
    chunk = max(1, min(65_536, MAX_SCORES // k))
    rounding = 2 * (d + 4) * np.finfo(np.float64).eps

    def measured(x: np.ndarray, x_norm: np.ndarray, centre: np.ndarray) -> np.ndarray:
        if metric == "euclidean":
            diff = x - mat[centre]
            return np.einsum("ij,ij->i", diff, diff)
        return 1.0 - np.einsum("ij,ij->i", x, unit[centre]) / x_norm

    def search(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x_norm = np.linalg.norm(x, axis=1)
        # One matrix product ranks the centres, but for rounding.  All centres that
        # rounding could have kept from the first place are measured directly.
        score = x @ unit.T
        if metric == "euclidean":
            score = norms**2 - 2.0 * score
            error = rounding * (norms**2 + 2.0 * x_norm[:, None] * norms)
        else:
            score = -score
            error = rounding * x_norm[:, None]
        near = score - error <= (score + error).min(axis=1)[:, None]
        best = near.argmax(axis=1)
        distance = measured(x, x_norm, best)
        near[np.arange(len(x)), best] = False
        rest = np.flatnonzero(near.any(axis=1))
        while len(rest):
            other = near[rest].argmax(axis=1)
            near[rest, other] = False
            found = measured(x[rest], x_norm[rest], other)
            closer = found < distance[rest]
            best[rest[closer]], distance[rest[closer]] = other[closer], found[closer]
            rest = rest[near[rest].any(axis=1)]
        return best, distance

    @pandas_udf("cluster int, distance double")
    def _nearest(vectors: pd.Series) -> pd.DataFrame:
        n = len(vectors)
        cluster = np.full(n, -1, dtype=np.int64)
        dist = np.full(n, np.nan)
        if n:
            x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors.values])
            if x.shape[1] != d:
                raise ValueError(f"vectors have {x.shape[1]} values, centres {d}")
            for lo in range(0, n, chunk):
                with np.errstate(invalid="ignore", divide="ignore"):
                    best, bd = search(x[lo:lo + chunk])
                ok = np.isfinite(bd)
                cluster[lo:lo + chunk] = np.where(ok, ids[best], -1)
                dist[lo:lo + chunk] = np.where(ok, bd, np.nan)
        found = cluster >= 0
        return pd.DataFrame(
            {
                "cluster": pd.Series(cluster).astype("Int32").where(found),
                "distance": pd.Series(dist).where(found),
            }
        )

    return _nearest(_col(features))
