"""Why a connection is anomalous: the parts that its fields have in its distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.operators.joins import bounded_broadcast
from farfield.plans.clustering import assign_nearest, model_from_centres
from farfield.plans.features import FeatureModel
from farfield.schema import FIELD_NAMES

LEAST_SHARE = 0.01
LEAST_DISTANCE = 1e-9


def explain_anomalies(
    conns: DataFrame, flagged: DataFrame, centres: DataFrame, model: FeatureModel, least_share: float = LEAST_SHARE
) -> DataFrame:
    """``(conn_id, cluster, field, share, rank)`` for the fields that make up a flagged connection's distance.

    The squared distance to the nearest centre is a sum over dimensions; a categorical field
    has as many as it has indicator slots.  Fields are ranked by share, equal ones in the order of the
    connection format, and left out below ``least_share``.  Only flagged connections are turned
    into vectors.
    """
    ids = flagged.select("conn_id").distinct()
    vectors = model.transform(conns.join(bounded_broadcast(ids), "conn_id", "left_semi"))
    pairs = model_from_centres(centres).centre_pairs()
    near = assign_nearest(vectors, pairs)
    by_cluster = bounded_broadcast(centres.select("cluster", "center"))
    squares = F.zip_with("features", "center", lambda x, c: (x - c) * (x - c))
    near = near.join(by_cluster, "cluster").select("conn_id", "cluster", squares.alias("squares"))

    sizes = [(f, 1) for f in model.numeric] + [(f, len(model.slots(f))) for f in model.categorical]
    parts, begin = [], 1
    for name, size in sizes:
        total = F.aggregate(F.slice("squares", begin, size), F.lit(0.0), lambda s, x: s + x)
        parts.append(F.struct((-total).alias("less"), F.lit(FIELD_NAMES.index(name)).alias("position"), F.lit(name).alias("field")))
        begin += size
    whole = F.aggregate("squares", F.lit(0.0), lambda s, x: s + x)
    ranked = near.select("conn_id", "cluster", whole.alias("whole"), F.sort_array(F.array(*parts)).alias("parts"))
    ranked = ranked.where(F.col("whole") >= LEAST_DISTANCE).select("conn_id", "cluster", "whole", F.posexplode("parts").alias("at", "part"))
    return ranked.select(
        "conn_id", "cluster", "part.field", (-F.col("part.less") / F.col("whole")).alias("share"), (F.col("at") + 1).alias("rank")
    ).where(F.col("share") >= least_share)
