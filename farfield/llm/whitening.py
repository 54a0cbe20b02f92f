"""Whitening of embeddings by an eigendecomposition that grows vector by vector.

Each task keeps the eigenvalues and eigenvectors of the covariance of the vectors it
has seen and updates them for every further one: a centred vector changes the covariance by
a matrix of rank one, whose effect on the eigenvalues is the solution of a secular equation.  The
spectra of the tasks are combined in the same way, an update for each eigenpair.  A last pass
over all vectors projects them on the axes found and settles the remaining rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.session import cut_lineage
from farfield.sources.tables import read_table

COMPONENTS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# Vectors that one task takes in, at about a thousand a second, and spectra that one task combines.
VECTORS_EACH = 2048
SPECTRA_EACH = 16
EPS = np.finfo(np.float64).eps
# Components with less than this share of the largest variance have none, but for rounding.
LEAST_SHARE = 1e-13


def _deflated(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tiny: float) -> np.ndarray:
    """Turn the axes of equal eigenvalues so that only one of each group meets ``z``; return the new ``z``.

    ``values`` ascend.  Changes ``vectors`` in place.
    """
    starts = np.flatnonzero(np.concatenate([[True], np.diff(values) > tiny]))
    sizes = np.diff(np.concatenate([starts, [len(values)]]))
    for begin, size in zip(starts[sizes > 1], sizes[sizes > 1]):
        part = z[begin : begin + size].copy()
        length = np.linalg.norm(part)
        if length == 0 or abs(part[-1]) == length:
            continue
        turned = -np.copysign(length, part[-1])
        mirror = part
        mirror[-1] -= turned
        mirror /= np.linalg.norm(mirror)
        axes = vectors[:, begin : begin + size]
        axes -= 2 * np.outer(axes @ mirror, mirror)
        z[begin : begin + size] = 0
        z[begin + size - 1] = turned
    return z


def _secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z2 / (d - x))``, one above each of the ascending ``d``.

    Each root is returned as the number of the nearest pole and the distance from it, since
    differences of close numbers would lose its digits.
    """
    n = len(d)
    gap = np.append(np.diff(d), z2.sum())
    middle = d + gap / 2
    at_middle = 1 + (z2 / (d - middle[:, None])).sum(1)
    near = np.arange(n) + ((at_middle < 0) & (np.arange(n) < n - 1))
    poles = d - d[near][:, None]
    from_left = near == np.arange(n)
    low = np.where(from_left, 0.0, -gap / 2)
    high = np.where(from_left, gap, 0.0)
    high[:-1] = np.where(from_left[:-1], gap[:-1] / 2, 0.0)
    x = (low + high) / 2
    for _ in range(100):
        away = poles - x[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            terms = z2 / away
            value, slope = 1 + terms.sum(1), (terms / away).sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # Newton's step for the function times the distance from the near pole, which is almost a line.
        step = x - value * x / (value + slope * x)
        inside = (step > low) & (step < high)
        new = np.where(inside, step, (low + high) / 2)
        exact = np.abs(value) <= 4 * EPS * (1 + np.abs(terms).sum(1))
        done = exact | (np.abs(new - x) <= 4 * EPS * np.abs(new))
        x = np.where(exact, x, new)
        if done.all():
            break
    return near, x


@dataclass
class Spectrum:
    """Eigenvalues (ascending) and eigenvectors of the scatter of ``count`` vectors around their mean."""

    size: int
    count: int = 0
    sums: np.ndarray = field(default=None)
    values: np.ndarray = field(default=None)
    vectors: np.ndarray = field(default=None)

    def __post_init__(self) -> None:
        if self.values is None:
            self.sums, self.values, self.vectors = np.zeros(self.size, np.int64), np.zeros(self.size), np.eye(self.size)

    def update(self, direction: np.ndarray) -> None:
        """Add ``direction`` times itself to the scatter."""
        z = self.vectors.T @ direction
        power = float(z @ z)
        if power == 0:
            return
        tiny = 8 * EPS * max(self.values[-1], power)
        z = _deflated(self.values, self.vectors, z, tiny)
        moved = np.abs(z) * np.sqrt(power) > tiny
        if not moved.any():
            return
        d, axes = self.values[moved], self.vectors[:, moved]
        near, away = _secular_roots(d, z[moved] ** 2)
        # ``gaps[i, j]``: root i less pole j.  The vector that has exactly these roots gives orthogonal axes.
        gaps = (d[near][:, None] - d) + away[:, None]
        poles = d[:, None] - d
        np.fill_diagonal(poles, 1.0)
        ratio = np.abs(gaps / poles.T)
        exact = np.sqrt(np.prod(ratio, axis=0)) * np.sign(z[moved])
        turn = exact / gaps
        turn /= np.linalg.norm(turn, axis=1)[:, None]
        self.values[moved] = d[near] + away
        self.vectors[:, moved] = axes @ turn.T
        order = np.argsort(self.values, kind="stable")
        if (order[1:] < order[:-1]).any():
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector of integers."""
        if self.count:
            self.update((self.count * x - self.sums) / np.sqrt(float(self.count) * (self.count + 1)))
        self.sums, self.count = self.sums + x, self.count + 1

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors behind another spectrum."""
        if self.count and other.count:
            for value, axis in zip(other.values, other.vectors.T):
                if value > 0:
                    self.update(np.sqrt(value) * axis)
            apart = other.sums / other.count - self.sums / self.count
            self.update(apart * np.sqrt(self.count * other.count / (self.count + other.count)))
        elif other.count:
            self.values, self.vectors = other.values.copy(), other.vectors.copy()
        self.sums, self.count = self.sums + other.sums, self.count + other.count


SPECTRA = "part long, size int, count long, sums binary, values binary, vectors binary"


def _spectrum_rows(part: int, spectra: dict[int, Spectrum]) -> pa.RecordBatch:
    rows = [
        {"part": part, "size": s.size, "count": s.count, "sums": s.sums.tobytes(), "values": s.values.tobytes(), "vectors": s.vectors.tobytes()}
        for s in spectra.values()
    ]
    types = {"part": pa.int64(), "size": pa.int32(), "count": pa.int64(), "sums": pa.binary(), "values": pa.binary(), "vectors": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(types))


def _read_spectrum(row: dict) -> Spectrum:
    size = row["size"]
    numbers = lambda name, kind=np.float64: np.frombuffer(row[name], kind).copy()
    return Spectrum(size, row["count"], numbers("sums", np.int64), numbers("values"), numbers("vectors").reshape(size, size))


def _by_size(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of each length in the column: length, their rows, and a matrix of them."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    flat, starts = column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield int(size), rows, flat[starts[rows][:, None] + np.arange(size)]


def spectra_of(distinct: DataFrame) -> dict[int, Spectrum]:
    """The spectrum of all vectors ``x`` of each length.

    Tasks build one spectrum each, which further tasks combine, ``SPECTRA_EACH`` at a time, so that a
    single one for each length reaches the driver.
    """

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        spectra: dict[int, Spectrum] = {}
        for batch in batches:
            for size, _, rows in _by_size(batch.column(0)):
                spectrum = spectra.setdefault(size, Spectrum(size))
                for x in rows:
                    spectrum.add(x)
        yield _spectrum_rows(TaskContext.get().partitionId(), spectra)

    def combined(key: tuple, rows: pa.Table) -> pa.Table:
        spectrum = Spectrum(key[1].as_py())
        for row in rows.sort_by("part").to_pylist():
            spectrum.merge(_read_spectrum(row))
        return pa.Table.from_batches([_spectrum_rows(key[0].as_py(), {spectrum.size: spectrum})])

    dealt = distinct.select("x").repartition(distinct.count() // VECTORS_EACH + 1)
    spectra = cut_lineage(dealt.mapInArrow(built, SPECTRA))
    last = spectra.agg(F.coalesce(F.max("part"), F.lit(0))).first()[0]
    while last > 0:
        groups = spectra.groupBy(F.expr(f"part div {SPECTRA_EACH}").alias("group"), "size")
        spectra, last = cut_lineage(groups.applyInArrow(combined, SPECTRA)), last // SPECTRA_EACH
    return {row["size"]: _read_spectrum(row.asDict()) for row in spectra.toLocalIterator()}


@dataclass
class Whitening:
    """What turns vectors of one length into whitened components."""

    count: int
    sums: np.ndarray
    axes: np.ndarray  # a column for each component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.count * x - self.sums) / self.count

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Sum of ``(count * x - sums)^2``, exact; -1 where it exceeds a long."""
        apart = self.count * x - self.sums
        if not apart.size or float(np.abs(apart).max()) ** 2 * x.shape[1] < 2.0**62:
            return (apart**2).sum(1)
        exact = (apart.astype(object) ** 2).sum(1)
        return np.array([v if v < 2**63 else -1 for v in exact], np.int64)


def _products(distinct: DataFrame, models: dict[int, Whitening], whole: bool) -> dict[int, np.ndarray]:
    """Mean products of all pairs of coordinates on the models' axes: centred ones, or whitened unless ``whole``."""
    shared = distinct.sparkSession.sparkContext.broadcast(models)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in _by_size(batch.column(0)):
                model = shared.value[size]
                y = model.centred(x) @ model.axes if whole else model.whitened(x)
                sums[size] = sums.get(size, 0) + y.T @ y
        for size, total in sums.items():
            places = pa.array(np.arange(total.size))
            yield pa.RecordBatch.from_arrays([pa.array([size] * total.size, pa.int32()), places, pa.array(total.ravel())], ["size", "place", "sum"])

    sums = distinct.select("x").mapInArrow(summed, "size int, place long, sum double").groupBy("size", "place").agg(F.sum("sum").alias("sum"))
    found: dict[int, list[tuple[int, float]]] = {}
    for size, place, value in sums.collect():  # one square matrix for each length
        found.setdefault(size, []).append((place, value))
    matrices = {}
    for size, values in found.items():
        flat = np.array([v for _, v in sorted(values)])
        matrices[size] = flat.reshape(int(np.sqrt(len(flat))), -1) / models[size].count
    return matrices


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Whitening for each length of the distinct integer vectors ``x``.

    The eigenvectors that the tasks' updates lead to span the whole space, so the covariance on
    these axes, nearly diagonal, has the exact ones after one more small decomposition.  Components
    without variance cannot be whitened and are left out.
    """
    models = {
        size: Whitening(s.count, s.sums, np.linalg.qr(s.vectors)[0], s.values, s.values)
        for size, s in spectra_of(distinct).items()
    }
    for size, covariance in _products(distinct, models, True).items():
        model = models[size]
        variances, turn = np.linalg.eigh((covariance + covariance.T) / 2)
        used = [i for i in range(size)[::-1] if variances[i] > LEAST_SHARE * max(variances[-1], 0)][:components]
        model.axes, model.variances = model.axes @ turn[:, used], variances[used]
        model.explained = model.variances / np.trace(covariance) if used else model.variances
    for size, covariance in _products(distinct, models, False).items():
        models[size].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
    return models


def stepped(vector: Column) -> Column:
    """The vector in whole steps of 1 / ``STEPS_PER_UNIT``, shifted to positive numbers."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * STEPS_PER_UNIT).cast("long") + OFFSET)


def whitened_vectors(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of ``table (vec_id, embedding)``: a row for each vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors fitted on),
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``.  Equal vectors count once in
    the fit, and each gets its rows.  Null and empty vectors and those with a null or non-finite
    entry are left out.  Vectors of different lengths are whitened apart.  There are no rows for vectors
    that all equal each other, as nothing varies.
    """
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    rows = table.where(F.size("embedding") > 0).where(~F.exists("embedding", odd)).select("vec_id", stepped(F.col("embedding")).alias("x"))
    models = fit_whitening(cut_lineage(rows.select("x").distinct()), components)
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, x in _by_size(batch.column(1)):
                model = shared.value[size]
                each = len(model.variances)
                deviation = np.repeat(model.deviation(x), each)
                columns = {
                    "vec_id": batch.column(0).take(pa.array(np.repeat(at, each))),
                    "component": pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(at))),
                    "n": pa.array(np.full(each * len(at), model.count)),
                    "deviation": pa.array(deviation, mask=deviation < 0),
                    "whitened": pa.array(model.whitened(x).ravel()),
                    "explained": pa.array(np.tile(model.explained, len(at))),
                    "identity_error": pa.array(np.full(each * len(at), model.identity_error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(projected, columns)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitened components of all ``embeddings``."""
    return whitened_vectors(read_table(spark, root, "embeddings"))
