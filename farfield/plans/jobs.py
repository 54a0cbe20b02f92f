"""Jobs over a folder of connection tables.

Each function takes a session and the folder holding the tables
(``conn_log.parquet``, ``conn_feed_lines.parquet``, ``attack_types.parquet``)
and returns the job's result as a lazy DataFrame.  Jobs whose purpose is to
persist a table also write it, under the session's shared checkpoint folder
unless an output path is given, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farfield.operators import profile, quality
from farfield.plans import features
from farfield.schema import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from farfield.session import materialize, scratch_path, temporary_tables
from farfield.sources import feed, tables

LABELS = ["label"]
PROFILE = ["label", "protocol_type"]


def run_row_count(spark: SparkSession, root: str) -> DataFrame:
    return profile.row_count(tables.conn_log(spark, root))


def run_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.label_distribution(tables.connections(spark, root, LABELS))


def run_label_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.label_counts(tables.connections(spark, root, LABELS), top=25)


def run_label_byte_profile(
    spark: SparkSession, root: str, protocol: str = "icmp"
) -> DataFrame:
    return profile.label_byte_profile(
        tables.connections(spark, root, PROFILE + ["src_bytes", "dst_bytes"]), protocol
    )


def run_protocol_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.protocol_distribution(tables.connections(spark, root, PROFILE))


def run_labels_by_protocol(
    spark: SparkSession, root: str, protocol: str = "tcp"
) -> DataFrame:
    return profile.labels_by_protocol(tables.connections(spark, root, PROFILE), protocol)


def run_service_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.service_distribution(
        tables.connections(spark, root, PROFILE + ["service"])
    )


def run_attack_category_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.attack_category_distribution(
        tables.connections(spark, root, PROFILE), tables.attack_types(spark, root)
    )


def run_filter_attacks(spark: SparkSession, root: str) -> DataFrame:
    return profile.filter_attacks(tables.connections(spark, root))


def run_sample_rows(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    return quality.sample_by_key(tables.connections(spark, root), fraction)


def run_dedupe_connections(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write the de-duplicated connection log and return the written table."""
    path = out or scratch_path(spark, "connections")
    quality.write_deduped(tables.conn_log(spark, root), path)
    return spark.read.parquet(path)


def run_validate_connections(
    spark: SparkSession, root: str, quarantine: str | None = None
) -> DataFrame:
    """Write records that break a rule to a quarantine table and return it."""
    path = quarantine or scratch_path(spark, "connection-problems")
    # Checks come first, so that only failing ids are compared for repeats.
    quality.write_quarantine(quality.validate_connections(tables.conn_log(spark, root)).distinct(), path)
    return spark.read.parquet(path)


def run_ingest_connection_files(
    spark: SparkSession, root: str, landing: str | None = None
) -> DataFrame:
    """Load the delivered lines into a landing table; return the typed rows."""
    path = landing or scratch_path(spark, "landing")
    good, _ = feed.ingest_feed(spark, tables.feed_lines(spark, root), path)
    return good


def run_reject_connection_lines(spark: SparkSession, root: str) -> DataFrame:
    return feed.rejected_lines(feed.parse_feed_lines(tables.feed_lines(spark, root)))


def _model_input(spark: SparkSession, root: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One de-duplicated copy of the columns, for all passes over them."""
    return materialize(tables.connections(spark, root, columns), spark, "model-input")


def run_index_categories(spark: SparkSession, root: str) -> DataFrame:
    return features.vocabulary(tables.connections(spark, root, CATEGORICAL_FIELDS))


def run_one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    return features.one_hot_encode(_model_input(spark, root, CATEGORICAL_FIELDS))


def run_assemble_features(spark: SparkSession, root: str) -> DataFrame:
    model = features.FeatureModel(list(features.NUMERIC_FIELDS), [])
    return model.transform(tables.connections(spark, root, NUMERIC_FIELDS))


def run_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    conns = _model_input(spark, root, NUMERIC_FIELDS)
    model = features.fit_feature_model(conns, categorical=[], scale=True)
    return model.transform(conns)


def run_mixed_features(spark: SparkSession, root: str) -> DataFrame:
    conns = _model_input(spark, root, NUMERIC_FIELDS + CATEGORICAL_FIELDS)
    return features.fit_feature_model(conns).transform(conns)


# ---- modelling jobs ------------------------------------------------------------
MODEL_COLUMNS = NUMERIC_FIELDS + CATEGORICAL_FIELDS + ["label"]


def _vectors(spark: SparkSession, root: str, mixed: bool = True, scale: bool = True,
             name: str = "vectors"):
    """Fit a feature model on the connections and materialise its vectors."""
    from farfield.plans.detector import ROWS_PER_FILE, vectorise

    # One de-duplicated copy feeds the two fitting passes and the vectors.  A vector takes
    # long for its few bytes of input, so these are dealt out by rows as well.
    conns = materialize(tables.connections(spark, root, MODEL_COLUMNS), spark, "model-input", ROWS_PER_FILE)
    fm = features.fit_feature_model(
        conns, categorical=CATEGORICAL_FIELDS if mixed else [], scale=scale
    )
    return fm, vectorise(spark, conns, fm, name=name)


def _centres_with_sizes(spark, model, assigned: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F

    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return model.centres_frame(spark).join(sizes, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "center"
    )


def run_kmeans_mixed(spark: SparkSession, root: str, k: int = 192, max_iter: int = 40,
                     tol: float = 1e-5, seed: int = 42) -> DataFrame:
    """The main model: ``(cluster, size, center)`` in the scaled mixed space."""
    from farfield.plans.clustering import fit_clusters

    _, vec = _vectors(spark, root)
    model = fit_clusters(vec, k, max_iter=max_iter, tol=tol, seed=seed)
    return _centres_with_sizes(spark, model, model.assign(vec))


def run_kmeans_cosine(spark: SparkSession, root: str, k: int = 187, max_iter: int = 40,
                      tol: float = 1e-5, seed: int = 42) -> DataFrame:
    """Cosine K-means on the mixed features: ``(cluster, size, center)``."""
    from farfield.plans.clustering import fit_clusters

    _, vec = _vectors(spark, root)
    model = fit_clusters(vec, k, distance="cosine", max_iter=max_iter, tol=tol, seed=seed)
    return _centres_with_sizes(spark, model, model.assign(vec))


def run_kmeans_bisecting(spark: SparkSession, root: str, k: int = 188, max_iter: int = 40,
                         seed: int = 42) -> DataFrame:
    """Bisecting K-means on the mixed features: ``(cluster, size, center)``."""
    from farfield.plans.clustering import fit_clusters

    _, vec = _vectors(spark, root)
    model = fit_clusters(vec, k, algorithm="bisecting", max_iter=max_iter, tol=None, seed=seed)
    return _centres_with_sizes(spark, model, model.assign(vec))


def run_cluster_centers(spark: SparkSession, root: str, k: int = 192, seed: int = 42) -> DataFrame:
    """Centres of the main model, ``(cluster, center)``, in the scaled space."""
    from farfield.plans.clustering import fit_clusters

    _, vec = _vectors(spark, root)
    return fit_clusters(vec, k, seed=seed).centres_frame(spark)


def run_kmeans_baseline_report(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """K-means with library defaults (k=2, 20 iterations, tolerance 1e-4) on raw
    numerics: ``(cluster, center, label, count, rank)``, most frequent first."""
    from pyspark.sql import functions as F

    from farfield.functions.labels import label_key
    from farfield.operators.contingency import cluster_label_counts, cluster_label_ranked
    from farfield.plans.clustering import fit_clusters

    _, vec = _vectors(spark, root, mixed=False, scale=False, name="raw-vectors")
    model = fit_clusters(vec, 2, max_iter=20, tol=1e-4, seed=seed)
    assigned = model.assign(vec).select("cluster", label_key("label").alias("label_key"))
    ranked = cluster_label_ranked(cluster_label_counts(assigned))
    return (
        model.centres_frame(spark)
        .join(ranked, "cluster", "inner")
        .select("cluster", "center", "label", "count", "rank")
        .orderBy("cluster", "rank")
    )


def run_kmeans_formula(spark: SparkSession, root: str, k: int = 100, max_iter: int = 40,
                       seed: int = 42) -> DataFrame:
    """K-means (k-means|| start) on every raw numeric column: ``(conn_id, cluster)``."""
    from farfield.plans.clustering import fit_clusters

    _, vec = _vectors(spark, root, mixed=False, scale=False, name="raw-vectors")
    model = fit_clusters(vec, k, max_iter=max_iter, seed=seed, init_mode="k-means||")
    return model.assign(vec).select("conn_id", "cluster")


def run_random_projection_3d(spark: SparkSession, root: str, k: int = 100, seed: int = 42) -> DataFrame:
    """Cluster raw numerics (k=100) and project every connection to ``x, y, z``."""
    from farfield.plans.clustering import fit_clusters
    from farfield.plans.projection import project_3d

    fm, vec = _vectors(spark, root, mixed=False, scale=False, name="raw-vectors")
    model = fit_clusters(vec, k, max_iter=40, seed=seed)
    return project_3d(model.assign(vec), fm.size, seed=seed)


def run_cluster_sample_projection(spark: SparkSession, root: str, k: int = 100,
                                  fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Fit raw-numeric K-means, keep a 1% sample of assigned connections and
    project it: ``(conn_id, cluster, sampled_in_cluster, x, y, z)``."""
    from pyspark.sql import functions as F

    from farfield.operators.joins import bounded_broadcast
    from farfield.plans.clustering import fit_clusters
    from farfield.plans.projection import project_3d

    fm, vec = _vectors(spark, root, mixed=False, scale=False, name="raw-vectors")
    model = fit_clusters(vec, k, max_iter=40, seed=seed)
    sample = model.assign(vec).sample(False, fraction, seed)
    view = materialize(project_3d(sample, fm.size, seed=seed), spark, "projection")
    counts = view.groupBy("cluster").agg(F.count("*").alias("sampled_in_cluster"))
    return view.join(bounded_broadcast(counts), "cluster").select(
        "conn_id", "cluster", "sampled_in_cluster", "x", "y", "z"
    )


def run_detect_anomalies(spark: SparkSession, root: str, k: int = 192, n: int = 100,
                         out: str | None = None) -> DataFrame:
    """Fit the main model, flag connections at least as far out as the n-th
    farthest, write the detector, centres and flagged records; return
    ``(conn_id, cluster, distance)`` of the flagged rows."""
    from farfield.plans import detector


    # One de-duplicated copy feeds the fitting passes, the vectors and scoring.
    conns = materialize(tables.connections(spark, root, MODEL_COLUMNS), spark, "model-input")
    det = detector.detect_anomalies(spark, conns, k=k, n=n)
    path = out or scratch_path(spark, "detection")
    detector.write_detection(spark, det, tables.conn_log(spark, root), path)
    return spark.read.parquet(f"{path}/flagged").select("conn_id", "cluster", "distance")


# ---- searches for k ------------------------------------------------------------
def _refined(spark, vec, coarse: list[int], scorer: str, algorithm="kmeans", distance="euclidean",
             fine_step: int = 10, runs: int = 2, max_iter: int = 40, tol=1e-5, seed: int = 42):
    """A coarse grid, then a finer repeated grid around its elbow.

    Cost falls as k grows, so its lowest value says nothing.  A curve without an
    elbow is refined around its lowest score.
    """
    from pyspark.sql import functions as F

    from farfield.operators.selection import elbow_k

    from farfield.plans.sweeps import Stage, _best_k, sweep

    first = sweep(spark, vec, [Stage(tuple(coarse), 1, max_iter, tol)], scorer, algorithm,
                  distance, seed).withColumn("stage", F.lit(1))
    elbow = elbow_k(first).first()
    best = elbow["k"] if elbow else _best_k(first.collect())
    span = max(coarse[1] - coarse[0], fine_step) if len(coarse) > 1 else fine_step
    fine = [k for k in range(best - span + fine_step, best + span, fine_step) if k >= 2]
    second = sweep(spark, vec, [Stage(tuple(fine), runs, max_iter, tol)], scorer, algorithm,
                   distance, seed + 100).withColumn("stage", F.lit(2))
    return first.unionByName(second).select("stage", "run", "k", "score")


def run_sweep_cost_raw(spark: SparkSession, root: str) -> DataFrame:
    """Training cost of raw-numeric K-means at k = 20..100/20, with default
    (20 iterations, 1e-4) and tuned (40 iterations, 1e-5) convergence."""
    from pyspark.sql import functions as F

    from farfield.plans.sweeps import Stage, grid, sweep

    _, vec = _vectors(spark, root, mixed=False, scale=False, name="raw-vectors")
    ks = tuple(grid(20, 100, 20))
    default = sweep(spark, vec, [Stage(ks, 1, 20, 1e-4)], "cost").withColumn("setting", F.lit("default"))
    tuned = sweep(spark, vec, [Stage(ks, 1, 40, 1e-5)], "cost").withColumn("setting", F.lit("tuned"))
    return default.unionByName(tuned).select("setting", "run", "k", "score")


def run_sweep_cost_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Training cost on scaled numerics: 60..270/30, then a repeated finer grid."""
    from farfield.plans.sweeps import grid

    _, vec = _vectors(spark, root, mixed=False, scale=True, name="scaled-vectors")
    return _refined(spark, vec, grid(60, 270, 30), "cost")


def run_sweep_cost_mixed(spark: SparkSession, root: str) -> DataFrame:
    """Training cost on scaled mixed features: 60..270/30, then a finer grid."""
    from farfield.plans.sweeps import grid

    _, vec = _vectors(spark, root)
    return _refined(spark, vec, grid(60, 270, 30), "cost")


def run_sweep_entropy(spark: SparkSession, root: str, contingency_k: int = 180) -> DataFrame:
    """Weighted label entropy at 60..270/30, then cluster-by-label counts at
    k=180: rows ``(k, run, score, cluster, label, count)``, score rows with
    null counts and count rows with null scores."""
    from pyspark.sql import functions as F

    from farfield.plans.sweeps import Stage, contingency_sweep, grid, sweep

    _, vec = _vectors(spark, root)
    scores = sweep(spark, vec, [Stage(tuple(grid(60, 270, 30)))], "entropy")
    counts = contingency_sweep(spark, vec, [contingency_k], max_iter=40, tol=1e-5)
    return scores.select(
        "k", "run", "score", F.lit(None).cast("int").alias("cluster"),
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("long").alias("count"),
    ).unionByName(
        counts.select("k", F.lit(None).cast("int").alias("run"),
                      F.lit(None).cast("double").alias("score"), "cluster", "label", "count")
    )


def run_sweep_entropy_staged(spark: SparkSession, root: str, first: int = 20, last: int = 300) -> DataFrame:
    """Coarse-to-fine entropy search (steps 10, 5, 1; 60 iterations, 1e-6 last)."""
    from farfield.plans.sweeps import staged_entropy_search

    _, vec = _vectors(spark, root)
    return staged_entropy_search(spark, vec, first, last)


def run_sweep_entropy_cosine(spark: SparkSession, root: str, first: int = 20, last: int = 300) -> DataFrame:
    """Coarse-to-fine entropy search for cosine K-means."""
    from farfield.plans.sweeps import staged_entropy_search

    _, vec = _vectors(spark, root)
    return staged_entropy_search(spark, vec, first, last, distance="cosine")


def run_sweep_entropy_bisecting(spark: SparkSession, root: str, first: int = 20, last: int = 300,
                                max_iter: int = 40) -> DataFrame:
    """Coarse-to-fine entropy search for bisecting K-means."""
    from farfield.plans.sweeps import staged_entropy_search

    _, vec = _vectors(spark, root)
    return staged_entropy_search(spark, vec, first, last, algorithm="bisecting",
                                 max_iter=max_iter, final_max_iter=max_iter)


def run_sweep_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the mixed-feature model at k=20, 21."""
    from farfield.plans.sweeps import Stage, sweep

    _, vec = _vectors(spark, root)
    return sweep(spark, vec, [Stage((20, 21))], "silhouette")


def run_sweep_contingency(spark: SparkSession, root: str) -> DataFrame:
    """Cluster-by-label counts at every k of 175..195 (60 iterations, 1e-6)."""
    from farfield.plans.sweeps import contingency_sweep, grid

    _, vec = _vectors(spark, root)
    return contingency_sweep(spark, vec, grid(175, 195, 1), max_iter=60, tol=1e-6)


def run_compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Cluster-by-label counts of Euclidean k=192, cosine k=187 and bisecting
    k=188 models fitted on the same vectors, tagged by model."""
    from farfield.plans.sweeps import compare_models

    _, vec = _vectors(spark, root)
    specs = [("euclidean", "kmeans", "euclidean", 192), ("cosine", "kmeans", "cosine", 187),
             ("bisecting", "bisecting", "euclidean", 188)]
    return compare_models(spark, vec, specs)


# ---- streams -------------------------------------------------------------------
def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_stream_ingest_connections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the delivered lines into the typed table; return what it holds."""
    from farfield.streaming import pipelines as p

    base = out or scratch_path(spark, "stream-ingest")
    lines = p.read_stream(spark, tables.table_path(root, "conn_feed_lines"))
    _run_stream(p.ingest_stream(lines, f"{base}/tables", f"{base}/checkpoint"))
    return p.ingested_connections(spark, f"{base}/tables")


def run_stream_label_distribution(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running label distribution over the connection log read as a stream."""
    from farfield.streaming import pipelines as p

    base = out or scratch_path(spark, "stream-labels")
    records = p.read_stream(spark, tables.table_path(root, "conn_log"))
    _run_stream(p.label_distribution_stream(records, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def run_stream_hourly_attack_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Connections and attacks per start hour and protocol, late records included."""
    from farfield.streaming import pipelines as p

    base = out or scratch_path(spark, "stream-hourly")
    records = p.read_stream(spark, tables.table_path(root, "conn_log"))
    _run_stream(p.hourly_attack_stream(records, f"{base}/table", f"{base}/checkpoint"))
    return p.hourly_counts(spark, f"{base}/table")


def run_stream_scores(spark: SparkSession, root: str, detector_path: str,
                      alerts: bool = False, out: str | None = None) -> DataFrame:
    """Score the connection log, read as a stream, with a stored detector."""
    from farfield.plans.detector import Detector
    from farfield.streaming import pipelines as p

    base = out or scratch_path(spark, "stream-alerts" if alerts else "stream-scores")
    det = Detector.load(spark, detector_path)
    records = p.read_stream(spark, tables.table_path(root, "conn_log"))
    start = p.alert_stream if alerts else p.score_stream
    _run_stream(start(records, det, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


# ---- the whole analysis ----------------------------------------------------------
def run_connection_analysis(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    entropy_grid: tuple[int, int, int] = (60, 270, 30),
    compare: tuple[tuple[str, str, str, int], ...] = (
        ("euclidean", "kmeans", "euclidean", 192),
        ("cosine", "kmeans", "cosine", 187),
        ("bisecting", "bisecting", "euclidean", 188),
    ),
    detector_k: int = 192,
) -> DataFrame:
    """Run the profile reports, model comparison, k search and detector.

    The connection table is de-duplicated and written once; every step reads
    that copy.  Each step's result is written under ``out/<step>`` and the
    returned table lists ``(step, rows, seconds, path)``.
    """
    import time

    from farfield.operators import anomaly
    from farfield.plans import detector, sweeps

    base = out or scratch_path(spark, "analysis")
    summary = []

    def save(step: str, df: DataFrame, started: float) -> None:
        path = f"{base}/{step}"
        df.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        summary.append((step, rows, round(time.time() - started, 3), path))

    # Every result is written under ``base``; what the steps share is not needed afterwards.
    with temporary_tables(spark):
        t = time.time()
        conns = materialize(tables.connections(spark, root), spark, "analysis-connections")
        summary.append(("connections", conns.count(), round(time.time() - t, 3), None))
        taxonomy = tables.attack_types(spark, root)
        reports = {
            "label_distribution": lambda: profile.label_distribution(conns),
            "label_counts": lambda: profile.label_counts(conns),
            "protocol_distribution": lambda: profile.protocol_distribution(conns),
            "labels_by_protocol_udp": lambda: profile.labels_by_protocol(conns, "udp"),
            "labels_by_protocol_tcp": lambda: profile.labels_by_protocol(conns, "tcp"),
            "labels_by_protocol_icmp": lambda: profile.labels_by_protocol(conns, "icmp"),
            "label_byte_profile": lambda: profile.label_byte_profile(conns, "icmp"),
            "attack_category_distribution": lambda: profile.attack_category_distribution(conns, taxonomy),
            "service_distribution": lambda: profile.service_distribution(conns),
            "rejected_lines": lambda: feed.rejected_lines(
                feed.parse_feed_lines(tables.feed_lines(spark, root))
            ),
        }
        for step, make in reports.items():
            t = time.time()
            save(step, make(), t)

        t = time.time()
        fm = features.fit_feature_model(conns)
        vec = detector.vectorise(spark, conns, fm, name="analysis-vectors")
        summary.append(("vectors", vec.count(), round(time.time() - t, 3), None))

        t = time.time()
        save("compare_models", sweeps.compare_models(spark, vec, compare), t)
        t = time.time()
        save("sweep_entropy", sweeps.sweep(spark, vec, [sweeps.Stage(tuple(sweeps.grid(*entropy_grid)))],
                                           "entropy"), t)

        t = time.time()
        det = detector.detect_anomalies(spark, conns, k=detector_k, prepared=(fm, vec))
        detector.write_detection(spark, det, conns, f"{base}/detection")
        save("top_anomalies", anomaly.top_anomalies(det.scored, 100), t)
    return spark.createDataFrame(summary, "step string, rows long, seconds double, path string")


# ---- traffic, reports and models over time -----------------------------------------
def run_traffic_window_features(spark: SparkSession, root: str) -> DataFrame:
    """The nine two-second traffic fields of every connection."""
    from farfield.operators.traffic import traffic_window_features

    return traffic_window_features(tables.connections(spark, root, ["start_ts", "dst_host", "service", "flag"]))


def run_attack_field_separation(spark: SparkSession, root: str) -> DataFrame:
    """How well each numeric field sets each attack apart from normal traffic."""
    from farfield.operators.separation import attack_field_separation

    return attack_field_separation(tables.connections(spark, root, NUMERIC_FIELDS + LABELS))


def run_attack_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Attacks by protocol, service, category and label, with subtotals."""
    from farfield.operators.breakdown import attack_breakdown

    return attack_breakdown(tables.connections(spark, root, PROFILE + ["service"]), tables.attack_types(spark, root))


def run_train_then_detect(spark: SparkSession, root: str, cutoff: str | None = None, k: int = 192, n: int = 100,
                          out: str | None = None) -> DataFrame:
    """Train a detector on past connections and flag later ones with the stored copy."""
    from farfield.plans.periods import CUTOFF, train_then_detect

    conns = materialize(tables.connections(spark, root, ["start_ts", *MODEL_COLUMNS]), spark, "model-input")
    return train_then_detect(spark, conns, out or scratch_path(spark, "detector"), cutoff or CUTOFF, k, n)


def run_choose_detector_model(spark: SparkSession, root: str, candidates: tuple | None = None,
                              out: str | None = None) -> DataFrame:
    """Compare clustering algorithms by label entropy and store the best model."""
    from farfield.plans.choice import CANDIDATES, choose_detector_model

    fm, vec = _vectors(spark, root)
    return choose_detector_model(spark, vec, fm, out or scratch_path(spark, "model-choice"), candidates or CANDIDATES)


def run_host_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Nine fields about the 255 connections before each connection."""
    from farfield.operators.traffic import host_history_features

    return host_history_features(tables.connections(spark, root, ["start_ts", "dst_host", "service", "flag"]))


def run_attack_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When attacks on each host began and ended, and how large they were."""
    from farfield.operators.episodes import attack_episodes

    return attack_episodes(tables.connections(spark, root, ["start_ts", "dst_host", "label", "service", "src_bytes"]))


def run_classify_attacks(spark: SparkSession, root: str, cutoff: str | None = None, out: str | None = None) -> DataFrame:
    """Learn attack categories from past connections and predict those of later ones."""
    from farfield.plans.categories import classify_attacks
    from farfield.plans.periods import CUTOFF

    conns = materialize(tables.connections(spark, root, ["start_ts", *MODEL_COLUMNS]), spark, "model-input")
    return classify_attacks(spark, conns, tables.attack_types(spark, root), out or scratch_path(spark, "categories"), cutoff or CUTOFF)


def run_gaussian_mixture_anomalies(spark: SparkSession, root: str, k: int = 23, n: int = 100, out: str | None = None) -> DataFrame:
    """The connections that a mixture of Gaussians over the scaled numeric fields finds least likely."""
    from farfield.plans.likelihood import mixture_anomalies

    _, vec = _vectors(spark, root, mixed=False, name="scaled-vectors")
    return mixture_anomalies(spark, vec, out or scratch_path(spark, "mixture"), k, n)
