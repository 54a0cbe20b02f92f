"""Graded toxicity: cumulative-link ordinal regression on word features.

One weight for each hashed word is shared by all grades; ordered thresholds cut
the summed weights into grades, so that ``P(grade <= k) = sigmoid(threshold_k - weights)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.llm.words import PUNCTUATION, text_bytes, text_chunks, word_hashes, word_spans
from farfield.sources.tables import read_table

FEATURES = 1 << 20
# Labelled documents that the model is fitted on, at most, dealt evenly to the grades.
SAMPLE_DOCS = 20_000
# A word of a single document says nothing about others.
LEAST_DOCS = 2
STEPS = 200
# Strengths to choose from, the strongest first.
L1 = (4.0, 2.0, 1.0, 0.5, 0.25)
# Parts of the sample, held out one by one until so many texts above grade 0 have been scored.
FOLDS = 4
ENOUGH_HELD_OUT = 500


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word features of each text, and where each text's start."""
    data, offsets = text_bytes(texts)
    starts, ends, counts = word_spans(data, offsets, PUNCTUATION)
    slots = (word_hashes(data, starts, ends) % np.uint64(FEATURES)).astype(np.int64)
    keys = np.unique(np.repeat(np.arange(len(counts)), counts) * FEATURES + slots)
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(counts) + 1) * FEATURES)


def _summed(weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights)])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class SeverityModel:
    """``rows_each`` is the number of labelled rows that each sampled row of a grade stands for."""

    weights: np.ndarray
    thresholds: np.ndarray
    rows_each: np.ndarray
    least_toxic: float = 0.5

    def chances(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Chance of each grade, a row for each text."""
        reach = self.thresholds - _summed(self.weights[slots], bounds)[:, None]
        below = 1 / (1 + np.exp(-np.clip(reach, -500, 500)))
        ends = np.zeros((len(below), 1))
        chances = np.diff(np.hstack([ends, below, ends + 1]), axis=1) * self.rows_each
        return chances / chances.sum(1, keepdims=True)


def _sampled(docs: DataFrame, severities: DataFrame, grades: int) -> tuple[DataFrame, np.ndarray]:
    """``(text, severity, turn)`` of at most ``SAMPLE_DOCS`` documents, and how many each grade has in all.

    A document's place within its grade is estimated from a hash of its id, and the
    first places of all grades are taken: rare grades whole, the others evenly.  Only
    the texts of documents chosen so are fetched.
    """
    known = severities.where("doc_id is not null and severity is not null").groupBy("doc_id").agg(F.max("severity").cast("int").alias("severity"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    totals = np.zeros(grades)
    for severity, count in known.groupBy("severity").count().collect():
        totals[severity] = count
    spread = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    place = spread * F.element_at(F.array(*map(F.lit, totals.tolist())), F.col("severity") + 1)
    chosen = known.orderBy(place, "doc_id").limit(SAMPLE_DOCS)
    # Rows that repeat an id count once, so that the sample keeps its bound.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "severity").agg(F.min("text").alias("text"))
    return texts.select("text", "severity", F.xxhash64("doc_id").alias("turn")), totals


def _fitted(slots: np.ndarray, bounds: np.ndarray, grade: np.ndarray, rows_each: np.ndarray, l1: float) -> SeverityModel:
    """Fit on texts with the given word features and grades."""
    grades = len(rows_each)
    common = np.bincount(slots, minlength=FEATURES)[slots] >= LEAST_DOCS
    owner = np.repeat(np.arange(len(grade)), np.diff(bounds))[common]
    used, slots = np.unique(slots[common], return_inverse=True)
    bounds = np.searchsorted(owner, np.arange(len(grade) + 1))

    share = np.cumsum(np.bincount(grade, minlength=grades) + 0.5)
    share = share[:-1] / share[-1]
    thresholds, weights = np.log(share / (1 - share)), np.zeros(len(used))
    seen, seen_thresholds = np.full(len(used), 1e-8), np.full(grades - 1, 1e-8)
    for _ in range(STEPS):
        reach = np.hstack([np.full((len(grade), 1), -40.0), thresholds - _summed(weights[slots], bounds)[:, None], np.full((len(grade), 1), 40.0)])
        below = 1 / (1 + np.exp(-np.clip(reach, -40, 40)))
        row = np.arange(len(grade))
        upper, lower = below[row, grade + 1], below[row, grade]
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.bincount(slots, np.repeat(1 - upper - lower, np.diff(bounds)), len(used))
        moves = np.bincount(grade, lower * 0 - upper * (1 - upper) / chance, grades)[:-1]
        moves += np.bincount(grade, lower * (1 - lower) / chance, grades)[1:]
        seen += slope**2
        seen_thresholds += moves**2
        step = 0.5 / np.sqrt(seen)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * l1, 0)  # most words carry no weight
        thresholds = np.maximum.accumulate(thresholds - 0.1 / np.sqrt(seen_thresholds) * moves + np.arange(grades - 1) * 1e-6)
    full = np.zeros(FEATURES)
    full[used] = weights
    return SeverityModel(full, thresholds, rows_each)


def _best_mark(toxic: np.ndarray, chance: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """The highest F1 score that marking from some chance on reaches, and that chance.

    ``rows`` is the number of rows that each text stands for.
    """
    order = np.argsort(-chance, kind="stable")
    toxic, chance, rows = toxic[order], chance[order], rows[order]
    f1 = 2 * np.cumsum(rows * toxic) / (np.cumsum(rows) + (rows * toxic).sum())
    f1[:-1][chance[:-1] == chance[1:]] = 0  # equal chances are marked together
    best = int(f1.argmax())
    return f1[best], (chance[best] + chance[min(best + 1, len(chance) - 1)]) / 2


def _held_out_chances(spark: SparkSession, sample: tuple[np.ndarray, ...], fold: np.ndarray, folds: int) -> np.ndarray:
    """Chance of a grade above 0 for each text of the first ``folds`` folds, a row for each strength of ``L1``.

    Each comes from a model fitted without the text's fold.  Every model is fitted by a task of its own.
    """
    shared = spark.sparkContext.broadcast((*sample, fold))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, sizes, grade, rows_each, fold = shared.value
        for batch in batches:
            for job in batch.column(0).to_pylist():
                out = fold == job // len(L1)
                parts = [(slots[np.repeat(x, sizes)], np.concatenate([[0], np.cumsum(sizes[x])])) for x in (~out, out)]
                chances = 1 - _fitted(*parts[0], grade[~out], rows_each, L1[job % len(L1)]).chances(*parts[1])[:, 0]
                yield pa.RecordBatch.from_pydict({"job": pa.array([job]), "chances": pa.array([chances])})

    jobs = folds * len(L1)
    chances = np.zeros((len(L1), len(fold)))
    for job, found in spark.range(0, jobs, 1, jobs).mapInArrow(fitted, "job long, chances array<double>").collect():
        chances[job % len(L1), fold == job // len(L1)] = found
    return chances


def fit_severity(docs: DataFrame, severities: DataFrame, grades: int) -> SeverityModel:
    """Fit on ``docs (doc_id, text)`` with ``severities (doc_id, severity)`` from 0 to ``grades`` - 1.

    At most ``SAMPLE_DOCS`` documents are used, with all those of rare grades among them;
    chances are then corrected to the shares that the grades have in all.
    How strongly weights shrink, and from which chance on a text is marked as
    toxic, is what serves held-out rows best.  Documents without a severity are ignored; of
    several severities the highest counts, and null texts have no words.  Grades that no document
    has keep a small chance, so that a model comes of an empty table too.
    """
    sample, totals = _sampled(docs, severities, grades)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            slots, bounds = _features(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(slots, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1), batch.column(2)], ["slots", "severity", "turn"])

    rows = sample.mapInArrow(hashed, "slots array<int>, severity int, turn long").toArrow().sort_by("turn")
    lists = rows.column("slots").combine_chunks()
    slots, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    grade = rows.column("severity").to_numpy()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    taken = np.bincount(grade, minlength=grades)
    rows_each = np.where(taken > 0, totals / np.maximum(taken, 1), 1.0)

    fold = np.zeros(len(grade), int)
    fold[np.argsort(grade, kind="stable")] = np.arange(len(grade)) % FOLDS  # each has its share of every grade
    folds = 0
    if min(taken[0], taken[1:].sum()) >= FOLDS:
        toxic = np.cumsum([(grade[fold == k] > 0).sum() for k in range(FOLDS)])
        folds = min(FOLDS, int(np.searchsorted(toxic, ENOUGH_HELD_OUT)) + 1)
    held = fold < folds
    if not held.any():  # too few rows to hold any out
        return _fitted(slots, bounds, grade, rows_each, L1[len(L1) // 2])
    chances = _held_out_chances(docs.sparkSession, (slots, sizes, grade, rows_each), fold, folds)
    marks = [_best_mark(grade[held] > 0, x[held], rows_each[grade[held]]) for x in chances]
    best = max(range(len(L1)), key=lambda n: marks[n][0])
    model = _fitted(slots, bounds, grade, rows_each, L1[best])
    model.least_toxic = marks[best][1]
    return model


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``grade`` (the likeliest) and ``toxic`` for each row.

    ``toxic`` marks texts whose chance of a grade above 0 reaches the model's
    ``least_toxic``.  A null or empty text has no features and gets the scores of the thresholds alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            chances = shared.value.chances(*_features(batch.column(1)))
            expected = chances @ np.arange(chances.shape[1])
            columns = [expected, chances.argmax(1).astype(np.int32), 1 - chances[:, 0] >= shared.value.least_toxic]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "severity", "grade", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, severity double, grade int, toxic boolean")


def label_severities(labels: DataFrame) -> DataFrame:
    """``(doc_id, severity)``: 0 not toxic, 1 toxic, 2 toxic and of poor quality too."""
    severity = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    return labels.select("doc_id", severity.alias("severity"))


def grade_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every text in ``documents``, learned from ``labels``."""
    docs = read_table(spark, root, "documents")
    return score_severity(docs, fit_severity(docs, label_severities(read_table(spark, root, "labels")), grades=3))
