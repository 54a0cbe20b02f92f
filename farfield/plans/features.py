"""Feature vectors for clustering connections.

A connection becomes a vector of its numeric fields followed by one indicator
slot per categorical value, optionally divided by each dimension's sample
standard deviation (without centring, so zeros stay zero).  This is the
vectoriser behind every model in the library.

Fitting a ``FeatureModel`` takes two aggregations over the connections: value
counts per categorical field (partially aggregated, so a flood value costs
nothing extra) and one pass of MLlib's ``Summarizer`` for the sample standard
deviations of the numeric fields.  Those of the indicators follow from the counts.
Only model-sized results reach the driver: the vocabularies and one deviation
per dimension.  Applying the model is a single projection of built-in
expressions with the vocabulary and deviations inlined as literals, with no
join and no Python.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farfield.schema import CATEGORICAL_FIELDS, NUMERIC_FIELDS


def _constant(values: list, element: str) -> F.Column:
    """An array as one literal, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element}>")


def indicators(field: str, values: list[str], marks: list[float] | None = None) -> F.Column:
    """``array<double>`` with the mark (default 1) of the field's value in its slot, else zeros."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    if not values:
        return zeros(F.lit(0))
    at = F.array_position(_constant(values, "string"), F.col(field)).cast("int")
    mark = F.lit(1.0) if marks is None else F.get(_constant(marks, "double"), at - 1)
    return F.when(at > 0, F.concat(zeros(at - 1), F.array(mark), zeros(F.lit(len(values)) - at))).otherwise(
        zeros(F.lit(len(values)))
    )


def _all(conds: list[F.Column]) -> F.Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def complete(fields: list[str] | tuple[str, ...]) -> F.Column:
    """True when every one of ``fields`` is non-null."""
    return _all([F.col(c).isNotNull() for c in fields])


def vocabulary(conns: DataFrame, fields: list[str] | tuple[str, ...] = CATEGORICAL_FIELDS) -> DataFrame:
    """``(field, value, index, count)`` for every non-null categorical value.

    Values are indexed 0, 1, ... per field by count descending, ties by value
    in code-point order.  The value counts are tiny, so the ranking window
    runs over a few hundred rows.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    )
    counts = (
        conns.select(pairs.alias("p"))
        .select("p.field", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = Window.partitionBy("field").orderBy(F.desc("count"), F.asc("value"))
    return counts.select(
        "field",
        "value",
        (F.row_number().over(order) - 1).cast("int").alias("index"),
        "count",
    )


@dataclass
class FeatureModel:
    """A fitted vectoriser: vocabularies and per-dimension deviations."""

    numeric: list[str]
    categorical: list[str]
    vocab: dict[str, list[str]] = field(default_factory=dict)
    deviations: list[float] | None = None  # None: the vector is not scaled

    # ---- layout -------------------------------------------------------------
    def slots(self, f: str) -> list[str]:
        """Values of ``f`` with an indicator slot: all but the least frequent."""
        return self.vocab.get(f, [])[:-1]

    def dimension_names(self) -> list[str]:
        names = list(self.numeric)
        for f in self.categorical:
            names += [f"{f}={v}" for v in self.slots(f)]
        return names

    @property
    def size(self) -> int:
        return len(self.dimension_names())

    @property
    def scaled(self) -> bool:
        return self.deviations is not None

    def required(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)

    def included(self) -> F.Column:
        """Rows the model can vectorise: all numeric and categorical fields set."""
        return complete(self.required())

    # ---- applying -------------------------------------------------------------
    def vector(self) -> F.Column:
        """The feature vector as ``array<double>``.

        The numbers are scaled by a function over their array.  A division for each field would
        make one generated method that is too long for the JVM to compile, so it would be interpreted.
        """
        begin = len(self.numeric)
        numbers = F.array(*[F.col(c).cast("double") for c in self.numeric]).cast("array<double>")
        if self.deviations is not None:
            scales = _constant(self.deviations[:begin], "double")
            numbers = F.zip_with(numbers, scales, lambda x, s: F.when(s > 0, x / s).otherwise(0.0))
        parts = [numbers]
        for f in self.categorical:
            slots, marks = self.slots(f), None
            if self.deviations is not None:
                marks = [1.0 / s if s > 0 else 0.0 for s in self.deviations[begin : begin + len(slots)]]
            parts.append(indicators(f, slots, marks))
            begin += len(slots)
        return F.concat(*parts)

    def transform(
        self, conns: DataFrame, keep: list[str] | tuple[str, ...] = ("conn_id",), out: str = "features"
    ) -> DataFrame:
        """``keep`` columns and the feature vector of every included row."""
        return conns.where(self.included()).select(*keep, self.vector().alias(out))

    # ---- storing --------------------------------------------------------------
    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, v, i) for f in self.categorical for i, v in enumerate(self.vocab.get(f, []))]
        schema = "field string, value string, index int"
        return spark.createDataFrame(rows, schema)

    def deviation_frame(self, spark: SparkSession) -> DataFrame:
        devs = self.deviations or [1.0] * self.size
        rows = [(i, n, float(d)) for i, (n, d) in enumerate(zip(self.dimension_names(), devs))]
        return spark.createDataFrame(rows, "dim int, name string, deviation double")

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"numeric": self.numeric, "categorical": self.categorical, "scaled": self.scaled}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode(
            "overwrite"
        ).parquet(f"{path}/meta")
        self.vocabulary_frame(spark).write.mode("overwrite").parquet(f"{path}/vocabulary")
        self.deviation_frame(spark).write.mode("overwrite").parquet(f"{path}/deviations")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        vocab_rows = spark.read.parquet(f"{path}/vocabulary").collect()
        dev_rows = spark.read.parquet(f"{path}/deviations").orderBy("dim").collect()
        return cls.from_tables(
            meta["numeric"], meta["categorical"], vocab_rows,
            [r["deviation"] for r in dev_rows] if meta["scaled"] else None,
        )

    @classmethod
    def from_tables(
        cls,
        numeric: list[str],
        categorical: list[str],
        vocab_rows,
        deviations: list[float] | None,
    ) -> FeatureModel:
        """Rebuild a model from vocabulary rows ``(field, value, index)``."""
        vocab: dict[str, list[str]] = {f: [] for f in categorical}
        for r in sorted(vocab_rows, key=lambda r: (r["field"], r["index"])):
            if r["field"] in vocab:
                vocab[r["field"]].append(r["value"])
        model = cls(list(numeric), list(categorical), vocab, None)
        if deviations is not None:
            if len(deviations) != model.size:
                raise ValueError(
                    f"{len(deviations)} deviations for a {model.size}-dimensional vector"
                )
            model.deviations = [float(d) if d is not None else 0.0 for d in deviations]
        return model


def fit_feature_model(
    conns: DataFrame,
    numeric: list[str] | tuple[str, ...] = NUMERIC_FIELDS,
    categorical: list[str] | tuple[str, ...] = CATEGORICAL_FIELDS,
    scale: bool = True,
) -> FeatureModel:
    """Fit vocabularies and deviations over the rows the model can vectorise."""
    numeric, categorical = list(numeric), list(categorical)
    model = FeatureModel(numeric, categorical)
    rows = conns.where(model.included())
    counts = {}
    if categorical:
        vocab_rows = vocabulary(rows, categorical).collect()
        model = FeatureModel.from_tables(numeric, categorical, vocab_rows, None)
        counts = {(r["field"], r["value"]): r["count"] for r in vocab_rows}
    if not scale:
        return model
    model.deviations = _numeric_deviations(rows, numeric) if numeric else []
    for f in categorical:
        n = sum(counts[f, v] for v in model.vocab[f])
        model.deviations += [_indicator_deviation(counts[f, v], n) for v in model.slots(f)]
    return model


def _numeric_deviations(rows: DataFrame, numeric: list[str]) -> list[float]:
    """One pass of MLlib's Summarizer: a single vector-valued buffer with a numerically stable merge."""
    numbers = rows.select(*[F.col(c).cast("double").alias(c) for c in numeric])
    raw = VectorAssembler(inputCols=numeric, outputCol="_v", handleInvalid="keep").transform(numbers)
    stats = raw.select(Summarizer.metrics("std", "count").summary(F.col("_v")).alias("s")).first()["s"]
    if stats is None or not stats["count"]:
        return [0.0] * len(numeric)
    return [_clean(x) for x in stats["std"].toArray()]


def _indicator_deviation(ones: int, n: int) -> float:
    """Sample standard deviation of ``n`` values of which ``ones`` are 1 and the others 0."""
    return math.sqrt(ones * (n - ones) / (n * (n - 1))) if n > 1 else 0.0


def _clean(s) -> float:
    return 0.0 if s is None or math.isnan(s) else float(s)


def one_hot_encode(conns: DataFrame, key: str = "conn_id",
                   fields: list[str] | tuple[str, ...] = CATEGORICAL_FIELDS) -> DataFrame:
    """``(key, field, vector)`` per non-null categorical value.

    A field with m values gets m-1 indicator slots; its least frequent value
    (index m-1) is all zeros.  Vocabularies count every connection with a
    value for that field.
    """
    model = FeatureModel.from_tables([], list(fields), vocabulary(conns, fields).collect(), None)
    per_field = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f).isNotNull().alias("present"),
                    indicators(f, model.slots(f)).alias("vector"),
                )
                for f in fields
            ]
        )
    )
    return (
        conns.select(key, per_field.alias("e"))
        .where(F.col("e.present"))
        .select(key, "e.field", "e.vector")
    )


# ---- Plain SQL (DuckDB dialect) stating the same results, over views named after the tables ----------
_CONNECTIONS_SQL = "SELECT DISTINCT ON (conn_id) * FROM conn_log"


def _numeric_long_sql(src: str) -> str:
    parts = [
        f"SELECT conn_id, {i} AS dim, CAST({c} AS DOUBLE) AS x FROM {src}"
        for i, c in enumerate(NUMERIC_FIELDS)
    ]
    return " UNION ALL ".join(parts)


def _vectors_sql(mixed: bool, scaled: bool) -> str:
    required = list(NUMERIC_FIELDS) + (list(CATEGORICAL_FIELDS) if mixed else [])
    where = " AND ".join(f"{c} IS NOT NULL" for c in required)
    sql = f"""
WITH c AS ({_CONNECTIONS_SQL}),
inc AS (SELECT * FROM c WHERE {where}),
num AS ({_numeric_long_sql("inc")})"""
    if mixed:
        cats = " UNION ALL ".join(
            f"SELECT conn_id, '{f}' AS field, {p} AS fpos, {f} AS value FROM inc"
            for p, f in enumerate(CATEGORICAL_FIELDS)
        )
        sql += f""",
cat AS ({cats}),
voc AS (SELECT field, fpos, value,
               row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) - 1 AS idx
        FROM cat GROUP BY field, fpos, value),
m AS (SELECT field, fpos, count(*) AS m FROM voc GROUP BY field, fpos),
base AS (SELECT field, {len(NUMERIC_FIELDS)} + coalesce(sum(m - 1) OVER (ORDER BY fpos
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base FROM m),
slots AS (SELECT v.field, v.value, CAST(b.base + v.idx AS INTEGER) AS dim
          FROM voc v JOIN m USING (field) JOIN base b USING (field) WHERE v.idx < m.m - 1),
ind AS (SELECT k.conn_id, s.dim, CASE WHEN k.value = s.value THEN 1.0 ELSE 0.0 END AS x
        FROM cat k JOIN slots s USING (field)),
allx AS (SELECT * FROM num UNION ALL SELECT * FROM ind)"""
    else:
        sql += ",\nallx AS (SELECT * FROM num)"
    if scaled:
        sql += """,
dev AS (SELECT dim, stddev_samp(x) AS s FROM allx GROUP BY dim)
SELECT conn_id, list(CASE WHEN d.s > 0 THEN a.x / d.s ELSE 0.0 END ORDER BY a.dim) AS features
FROM allx a JOIN dev d USING (dim) GROUP BY conn_id"""
    else:
        sql += "\nSELECT conn_id, list(x ORDER BY dim) AS features FROM allx GROUP BY conn_id"
    return sql


ASSEMBLE_FEATURES_SQL = _vectors_sql(mixed=False, scaled=False)
STANDARD_SCALE_SQL = _vectors_sql(mixed=False, scaled=True)
MIXED_FEATURES_SQL = _vectors_sql(mixed=True, scaled=True)

_VOCAB_SQL = " UNION ALL ".join(
    f"SELECT conn_id, '{f}' AS field, {f} AS value FROM c WHERE {f} IS NOT NULL"
    for f in CATEGORICAL_FIELDS
)

INDEX_CATEGORIES_SQL = f"""
WITH c AS ({_CONNECTIONS_SQL}), cat AS ({_VOCAB_SQL})
SELECT field, value,
       CAST(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) - 1 AS INTEGER)
         AS index,
       count(*) AS count
FROM cat GROUP BY field, value
"""

ONE_HOT_ENCODE_SQL = f"""
WITH c AS ({_CONNECTIONS_SQL}), cat AS ({_VOCAB_SQL}),
voc AS (SELECT field, value,
               row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) - 1 AS idx
        FROM cat GROUP BY field, value),
m AS (SELECT field, count(*) AS m FROM voc GROUP BY field),
slots AS (SELECT v.field, v.value, v.idx FROM voc v JOIN m USING (field) WHERE v.idx < m.m - 1)
SELECT k.conn_id, k.field,
       coalesce(list(CASE WHEN k.value = s.value THEN 1.0 ELSE 0.0 END ORDER BY s.idx)
                FILTER (WHERE s.idx IS NOT NULL), []) AS vector
FROM cat k LEFT JOIN slots s USING (field)
GROUP BY k.conn_id, k.field
"""
