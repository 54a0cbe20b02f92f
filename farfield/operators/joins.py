"""Join helpers with checked broadcasts.

A broadcast join ships the whole of one side to every executor, which is only
safe when that side is known to be small.  ``bounded_broadcast`` measures the
side first and broadcasts only under the bound; above it the join falls back
to the planner's shuffle join, so a lookup table that grows never takes down
the executors.

``join_records`` is for two tables that both hold a row for each connection.
Spark judges a table by the size of its files, and vectors and assignments
compress so well that millions of rows look small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_records(left: DataFrame, right: DataFrame, key: str = "conn_id") -> DataFrame:
    """Inner join on ``key`` that shuffles both sides, whatever size their files have."""
    return left.hint("merge").join(right, key)
