"""Searching for a good number of clusters.

A sweep fits one model per ``(run, k)`` on a single vectorised table and
scores each fit: by K-means training cost, by the size-weighted label
entropy of its clusters, or by silhouette.  The vectors are written to the
shared checkpoint folder once, so every fit re-reads compact Parquet; fits
run a few at a time from a thread pool, which keeps the executors busy while
each fit's driver-side steps run (``fits_at_once``).  Only scores, one number per fit, come back;
cluster-by-label counts stay in tables.  Bisecting K-means makes all clusterings of a run
on its way to the largest one, so one fit serves them all.

Grids are written ``first..last/step`` with both ends included.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.functions.labels import label_key
from farfield.operators.contingency import cluster_entropy, cluster_label_counts, weighted_entropy
from farfield.plans.clustering import ClusterModel, cut_tree, fit_clusters
from farfield.plans.detector import silhouette_of
from farfield.session import intermediate_path

SCORERS = ("cost", "entropy", "silhouette")


def grid(first: int, last: int, step: int) -> list[int]:
    """``first..last/step`` with both ends included."""
    return list(range(first, last + 1, step))


def fits_at_once(vectors: DataFrame, most: int) -> int:
    """How many fits to run side by side, ``most`` for small tables.

    Each fit keeps a copy of the vectors in memory.  Where one fit has work for every core,
    a second is enough to fill the gaps between its passes.
    """
    fills = vectors.rdd.getNumPartitions() >= vectors.sparkSession.sparkContext.defaultParallelism
    return max(1, min(most, 2) if fills else most)


@dataclass(frozen=True)
class Stage:
    """One pass of a sweep: a grid, repeated ``runs`` times, with convergence."""

    ks: tuple[int, ...]
    runs: int = 1
    max_iter: int = 40
    tol: float | None = 1e-5


def entropy_of(model: ClusterModel, vectors: DataFrame) -> float | None:
    """Size-weighted label entropy of the model's clusters over ``vectors``."""
    assigned = model.assign(vectors).select("cluster", label_key("label").alias("label_key"))
    counts = cluster_label_counts(assigned)
    return weighted_entropy(cluster_entropy(counts)).first()["score"]


def score_fit(model: ClusterModel, vectors: DataFrame, scorer: str) -> float | None:
    if scorer == "cost":
        return model.training_cost
    if scorer == "entropy":
        return entropy_of(model, vectors)
    if scorer == "silhouette":
        return silhouette_of(model.assign(vectors))
    raise ValueError(f"scorer must be one of {SCORERS}")


def score_tree(
    spark: SparkSession, model: ClusterModel, vectors: DataFrame, ks: Iterable[int], scorer: str, path: str
) -> dict[int, float | None]:
    """Scores by k of the clusterings within a bisecting ``model``, which is written to ``path``."""
    if scorer not in SCORERS:
        raise ValueError(f"scorer must be one of {SCORERS}")
    cuts = cut_tree(spark, model, ks, path)
    if scorer == "cost":
        return {cut.k: cut.cost for cut in cuts}
    rows = [(cut.k, leaf, cluster) for cut in cuts for leaf, cluster in cut.clusters.items()]
    clusters = F.broadcast(spark.createDataFrame(rows, "k int, leaf int, part int"))
    assigned = model.assign(vectors, out="leaf")
    if scorer == "silhouette":
        parts = lambda k: assigned.join(clusters.where(F.col("k") == k), "leaf").withColumnRenamed("part", "cluster")
        return {cut.k: silhouette_of(parts(cut.k)) for cut in cuts}
    # Rows are counted by leaf once; the counts of all clusterings are sums of those.
    leaves = assigned.groupBy("leaf", label_key("label").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    counts = leaves.join(clusters, "leaf").groupBy(F.struct("k", "part").alias("cluster"), "label").agg(F.sum("count").alias("count"))
    scores = weighted_entropy(cluster_entropy(counts), F.col("cluster.k").alias("k")).collect()
    return {cut.k: None for cut in cuts} | {row["k"]: row["score"] for row in scores}


def sweep(
    spark: SparkSession,
    vectors: DataFrame,
    stages: Iterable[Stage],
    scorer: str = "cost",
    algorithm: str = "kmeans",
    distance: str = "euclidean",
    seed: int = 42,
    parallelism: int = 8,
) -> DataFrame:
    """``(run, k, score)`` for every fit of every stage.

    Run ``r`` of a stage uses seed ``seed + r``, so repeated grids are
    genuine restarts.  ``vectors`` should already be materialised (see
    ``farfield.plans.detector.vectorise``).
    """
    # The numbers of clusters that one fit serves.
    together = lambda ks: [ks] if algorithm == "bisecting" else [(k,) for k in ks]
    jobs = [(r, ks, stage) for stage in stages for r in range(stage.runs) for ks in together(stage.ks) if ks]

    trees = intermediate_path(spark, "cluster-trees")

    def one(numbered: tuple[int, tuple[int, tuple[int, ...], Stage]]) -> list[tuple[int, int, float | None]]:
        number, (r, ks, stage) = numbered
        model = fit_clusters(
            vectors, max(ks), algorithm=algorithm, distance=distance, max_iter=stage.max_iter,
            tol=stage.tol if algorithm == "kmeans" else None, seed=seed + r,
        )
        if algorithm == "bisecting":
            scores = score_tree(spark, model, vectors, ks, scorer, f"{trees}/{number}")
            return [(r, k, scores[k]) for k in ks]
        return [(r, ks[0], score_fit(model, vectors, scorer))]

    with ThreadPoolExecutor(max_workers=fits_at_once(vectors, parallelism)) as pool:
        rows = [row for found in pool.map(one, enumerate(jobs)) for row in found]
    return spark.createDataFrame(rows, "run int, k int, score double")


def staged_entropy_search(
    spark: SparkSession,
    vectors: DataFrame,
    first: int,
    last: int,
    runs: int = 2,
    algorithm: str = "kmeans",
    distance: str = "euclidean",
    final_max_iter: int = 60,
    final_tol: float = 1e-6,
    seed: int = 42,
    parallelism: int = 8,
    max_iter: int = 40,
    tol: float = 1e-5,
) -> DataFrame:
    """Coarse-to-fine search for the k with the lowest label entropy.

    Stage 1 scores ``first..last/10``; stage 2 scores steps of 5 around the
    best k, repeated ``runs`` times; stage 3 scores steps of 1 around the
    new best, repeated, at ``final_max_iter`` iterations and ``final_tol``.
    Each stage has seeds of its own.
    Returns every score with its ``stage``.
    """
    out = []

    def run_stage(ks, n_runs, max_iter, tol, label):
        ks = sorted({k for k in ks if first <= k <= last and k >= 2})
        df = sweep(
            spark, vectors, [Stage(tuple(ks), n_runs, max_iter, tol)], "entropy",
            algorithm, distance, seed + 1000 * label, parallelism,
        ).withColumn("stage", F.lit(label))
        rows = df.collect()
        out.extend(rows)
        return _best_k(rows)

    best = run_stage(grid(first, last, 10), 1, max_iter, tol, 1)
    best = run_stage(range(best - 10, best + 11, 5), runs, max_iter, tol, 2)
    run_stage(range(best - 4, best + 5), runs, final_max_iter, final_tol, 3)
    return spark.createDataFrame(
        [(r["stage"], r["run"], r["k"], r["score"]) for r in out],
        "stage int, run int, k int, score double",
    )


def _best_k(rows) -> int:
    sums: dict[int, list[float]] = {}
    for r in rows:
        if r["score"] is not None:
            sums.setdefault(r["k"], []).append(r["score"])
    return min(sums, key=lambda k: (sum(sums[k]) / len(sums[k]), k))


def _counts_by_label(
    spark: SparkSession, vectors: DataFrame, fits: Iterable[tuple[F.Column, dict]], max_iter: int,
    tol: float | None, seed: int, parallelism: int,
) -> DataFrame:
    """Cluster-by-label counts of several models, each with the column that tells it apart.

    Labels are free text, so the counts have no size bound: each model's are written by
    Spark, and the result reads them all.
    """
    path = intermediate_path(spark, "label-counts")

    def one(numbered) -> str:
        number, (tag, spec) = numbered
        tolerance = tol if spec.get("algorithm", "kmeans") == "kmeans" else None
        model = fit_clusters(vectors, max_iter=max_iter, tol=tolerance, seed=seed, **spec)
        assigned = model.assign(vectors).select("cluster", label_key("label").alias("label_key"))
        cluster_label_counts(assigned).select(tag, "cluster", "label", "count").write.parquet(f"{path}/{number}")
        return f"{path}/{number}"

    with ThreadPoolExecutor(max_workers=fits_at_once(vectors, parallelism)) as pool:
        return spark.read.parquet(*pool.map(one, enumerate(fits)))


def contingency_sweep(
    spark: SparkSession,
    vectors: DataFrame,
    ks: Iterable[int],
    algorithm: str = "kmeans",
    distance: str = "euclidean",
    max_iter: int = 60,
    tol: float | None = 1e-6,
    seed: int = 42,
    parallelism: int = 8,
) -> DataFrame:
    """``(k, cluster, label, count)`` for a model at every k of a grid."""
    fits = [(F.lit(k).alias("k"), {"k": k, "algorithm": algorithm, "distance": distance}) for k in ks]
    return _counts_by_label(spark, vectors, fits, max_iter, tol, seed, parallelism)


def compare_models(
    spark: SparkSession,
    vectors: DataFrame,
    specs: Iterable[tuple[str, str, str, int]],
    max_iter: int = 60,
    tol: float = 1e-6,
    seed: int = 42,
    parallelism: int = 3,
) -> DataFrame:
    """``(model, cluster, label, count)`` for each ``(name, algorithm, distance, k)``."""
    fits = [(F.lit(name).alias("model"), {"k": k, "algorithm": a, "distance": d}) for name, a, d, k in specs]
    return _counts_by_label(spark, vectors, fits, max_iter, tol, seed, parallelism)
