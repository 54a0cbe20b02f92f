"""Which numeric fields set each kind of attack apart from normal traffic.

The measure is the chance that a value drawn from an attack exceeds one drawn from normal
traffic, ties counting half.  It follows from counts of distinct values and a running
total of normal ones, so no pairs are formed, and any change of a field's scale leaves it as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.labels import NORMAL, label_key
from farfield.operators.joins import bounded_broadcast
from farfield.schema import FIELD_TYPES, NUMERIC_FIELDS, RATE_FIELDS
from farfield.session import cut_lineage


def attack_field_separation(conns: DataFrame) -> DataFrame:
    """``(label, field, attack_values, normal_values, separation)`` per attack label and field.

    ``conns`` holds one row per connection with the numeric fields and ``label``.  Unlabelled
    connections and null values do not count.  ``separation`` lies in [0, 1]; 0.5 means no
    difference, 1 that every attack value is above every normal one; it is null where
    either side has no values.

    A field may have as many distinct values as there are connections, so the running total is
    taken within ranges of values, to which the totals of the ranges before are added.
    """
    # Whole numbers and rates have a column each: as doubles, large byte counts would fall together.
    whole = lambda f: F.col(f).cast("long") if f not in RATE_FIELDS else F.lit(None).cast("long")
    rate = lambda f: F.col(f).cast("double") if f in RATE_FIELDS else F.lit(None).cast("double")
    fields = [F.struct(F.lit(f).alias("field"), whole(f).alias("whole"), rate(f).alias("rate")) for f in NUMERIC_FIELDS]
    values = conns.withColumn("key", label_key("label")).where("key is not null").select("key", F.inline(F.array(*fields)))
    counts = values.groupBy("key", "field", "whole", "rate").agg(F.count("*").alias("rows"))
    known = F.col("whole").isNotNull() | F.col("rate").isNotNull()
    counts = counts.withColumn("n", F.when(known, F.col("rows")).otherwise(0))
    counts = counts.withColumn("normal", F.when(F.col("key") == NORMAL, F.col("n")).otherwise(0))

    # Equal values always fall into one range, whatever their labels.
    ranged = cut_lineage(counts.repartitionByRange("field", "whole", "rate").withColumn("range", F.spark_partition_id()))
    totals = ranged.groupBy("field", "range").agg(F.sum("normal").alias("total"))
    by_field = Window.partitionBy("field")
    totals = totals.select(
        "field", "range", (F.sum("total").over(by_field.orderBy("range")) - F.col("total")).alias("before"),
        F.sum("total").over(by_field).alias("normal_values"),
    )
    within = Window.partitionBy("field", "range").orderBy("whole", "rate").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy("field", "range", "whole", "rate")
    placed = ranged.select("*", F.sum("normal").over(within).alias("up_to"), F.sum("normal").over(equal).alias("same"))
    placed = placed.where(F.col("key") != NORMAL).join(bounded_broadcast(totals), ["field", "range"])
    # Twice the number of normal values below, and once that of equal ones: exact in whole numbers.
    wins = (2 * (F.col("before") + F.col("up_to")) - F.col("same")).cast("decimal(19,0)") * F.col("n").cast("decimal(18,0)")
    summed = placed.groupBy(F.col("key").alias("label"), "field").agg(
        F.sum("n").alias("attack_values"), F.max("normal_values").alias("normal_values"), F.sum(wins).alias("wins")
    )
    pairs = 2.0 * F.col("attack_values") * F.col("normal_values")
    return summed.select(
        "label", "field", "attack_values", "normal_values", F.try_divide(F.col("wins").cast("double"), pairs).alias("separation")
    )


# Plain SQL (DuckDB dialect) stating the same result over a view named ``conn_log``, by counting pairs of values.
def _separation_sql() -> str:
    key = (
        "NULLIF(regexp_replace(lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')), '\\.$', ''), '')"
    )
    values = " UNION ALL ".join(
        f"SELECT key, '{f}' AS field, CAST({f} AS {'DOUBLE' if f in RATE_FIELDS else 'BIGINT'}) AS v FROM c" for f in FIELD_TYPES if f in NUMERIC_FIELDS
    )
    return f"""
WITH c AS (SELECT DISTINCT ON (conn_id) *, {key} AS key FROM conn_log),
x AS (SELECT key, field, v, count(*) AS n FROM ({values}) WHERE key IS NOT NULL GROUP BY ALL),
a AS (SELECT key AS label, field, v, n FROM x WHERE key <> 'normal'),
b AS (SELECT field, v, n FROM x WHERE key = 'normal' AND v IS NOT NULL),
sizes AS (SELECT label, field, CAST(coalesce(sum(n) FILTER (WHERE v IS NOT NULL), 0) AS BIGINT) AS attack_values FROM a GROUP BY ALL),
normals AS (SELECT field, CAST(sum(n) AS BIGINT) AS normal_values FROM b GROUP BY ALL),
pairs AS (SELECT label, a.field, sum(a.n * b.n * CASE WHEN a.v > b.v THEN 1.0 WHEN a.v = b.v THEN 0.5 ELSE 0 END) AS wins
          FROM a JOIN b ON a.field = b.field AND a.v IS NOT NULL GROUP BY ALL)
SELECT label, field, attack_values, coalesce(normal_values, 0) AS normal_values,
       CAST(wins AS DOUBLE) / (attack_values * normal_values) AS separation
FROM sizes LEFT JOIN normals USING (field) LEFT JOIN pairs USING (label, field)
"""


ATTACK_FIELD_SEPARATION_SQL = _separation_sql()
