"""Record checks, de-duplication and sampling of the connection log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.hashing import keep_by_key
from farfield.schema import CATEGORICAL_FIELDS, COUNTER_FIELDS, NUMERIC_FIELDS, RATE_FIELDS
from farfield.sources.tables import distinct_connections

# Rule names reported by ``validate_connections``.
RULES = (
    "label_spelling",
    "negative",
    "null_category",
    "null_feature",
    "rate_range",
    "unlabelled",
)


def _any(conds: list[F.Column]) -> F.Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def rule_checks(conns: DataFrame) -> dict[str, F.Column]:
    """One boolean column per rule; true when the record breaks it."""
    label = F.col("label")
    canonical = (
        (label == F.lower(label))
        & (label == F.regexp_replace(label, r"^\s+|\s+$", ""))
        & label.rlike(r"[^.]\.$")
    )
    return {
        "null_feature": _any([F.col(c).isNull() for c in NUMERIC_FIELDS]),
        "null_category": _any([F.col(c).isNull() for c in CATEGORICAL_FIELDS]),
        "unlabelled": label.isNull() | (F.regexp_replace(label, r"\s", "") == ""),
        "label_spelling": label.isNotNull() & ~F.coalesce(canonical, F.lit(False)),
        "rate_range": F.coalesce(
            _any([(F.col(c) < 0) | (F.col(c) > 1) for c in RATE_FIELDS]), F.lit(False)
        ),
        "negative": F.coalesce(
            _any([F.col(c) < 0 for c in COUNTER_FIELDS]), F.lit(False)
        ),
    }


def validate_connections(conns: DataFrame, key: str = "conn_id") -> DataFrame:
    """``(conn_id, problems)`` for every record that breaks a rule.

    ``problems`` lists the broken rule names, sorted.  A record breaking no
    rule gets no row.  The check is a single narrow projection and filter, so
    it runs in the scan's stage with no shuffle beyond the de-duplication of
    the input.
    """
    checks = rule_checks(conns)
    names = sorted(checks)
    problems = F.filter(
        F.array(*[F.when(checks[n], F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    # The list is produced by a one-row generator so that the filter on it
    # stays above it instead of being pushed down as a second copy.
    return (
        conns.select(F.col(key), F.inline(F.array(F.struct(problems.alias("problems")))))
        .where(F.size("problems") > 0)
    )


def write_quarantine(problems: DataFrame, path: str) -> None:
    """Write failing records and their problems to the quarantine table."""
    problems.write.mode("overwrite").parquet(path)


def dedupe_connections(log: DataFrame, key: str = "conn_id") -> DataFrame:
    """The log with each delivered record kept once, columns unchanged."""
    return distinct_connections(log, None, key)


def write_deduped(log: DataFrame, path: str, key: str = "conn_id") -> None:
    """Write the de-duplicated log to ``path``, replacing an earlier run.

    The output depends only on the input rows, so a rerun writes the same
    table, replacing the earlier one.
    """
    dedupe_connections(log, key).write.mode("overwrite").parquet(path)


def sample_by_key(conns: DataFrame, fraction: float = 0.01, key: str = "conn_id") -> DataFrame:
    """A repeatable sample chosen by hashing the record key.

    Independent of partitioning and of delivery order; every copy of a record
    gets the same decision and a larger fraction keeps a superset.
    """
    return conns.where(keep_by_key(key, fraction))


# Plain SQL (DuckDB dialect) stating the same results, over views named after the tables.
_CONNECTIONS_SQL = "SELECT DISTINCT ON (conn_id) * FROM conn_log"


def _validate_sql() -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in NUMERIC_FIELDS)
    any_cat = " OR ".join(f"{c} IS NULL" for c in CATEGORICAL_FIELDS)
    any_rate = " OR ".join(f"{c} < 0 OR {c} > 1" for c in RATE_FIELDS)
    any_neg = " OR ".join(f"{c} < 0" for c in COUNTER_FIELDS)
    canonical = (
        "(label = lower(label) AND label = regexp_replace(label, '^\\s+|\\s+$', '', 'g')"
        " AND regexp_matches(label, '[^.]\\.$'))"
    )
    conds = {
        "label_spelling": f"label IS NOT NULL AND NOT coalesce({canonical}, false)",
        "negative": f"coalesce({any_neg}, false)",
        "null_category": any_cat,
        "null_feature": any_null,
        "rate_range": f"coalesce({any_rate}, false)",
        "unlabelled": "label IS NULL OR regexp_replace(label, '\\s', '', 'g') = ''",
    }
    items = ", ".join(
        f"CASE WHEN {cond} THEN '{name}' END" for name, cond in sorted(conds.items())
    )
    return f"""
WITH c AS ({_CONNECTIONS_SQL}),
p AS (SELECT conn_id, list_filter([{items}], lambda x: x IS NOT NULL) AS problems FROM c)
SELECT conn_id, problems FROM p WHERE len(problems) > 0
"""


VALIDATE_CONNECTIONS_SQL = _validate_sql()

DEDUPE_CONNECTIONS_SQL = _CONNECTIONS_SQL

SAMPLE_ROWS_SQL = f"""
WITH c AS ({_CONNECTIONS_SQL})
SELECT * FROM c
WHERE CAST(('0x' || substr(md5(CAST(conn_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE)
      / 4294967296.0 < 0.01
"""
