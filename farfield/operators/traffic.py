"""Traffic fields that look back in time or over the last connections, computed from the connections.

Capture systems deliver these fields with each connection.  Computing them makes
captures without them fit for the models.

A sliding count is a running sum of events: a connection adds one when it starts and takes
it away when it leaves the window.  So each row costs the same however many
connections its window holds.  Hosts and services are also split by time: a
connection that is still in the window when the next slice begins is repeated there, and
a flooded host spreads over as many tasks as it has slices.

The fields about a host's history look back over a number of connections instead of seconds.
There a connection's place in the order of all connections stands in for its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farfield.operators.joins import bounded_broadcast
from farfield.session import cut_lineage

WINDOW_SECONDS = 2
SLICE_SECONDS = 30
HISTORY = 255
SLICE_ROWS = 100_000
SYN_ERRORS = ("S0", "S1", "S2", "S3")
REJECTED = ("REJ",)
WINDOW_FIELDS = [
    "count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate",
]


def _failures() -> list[Column]:
    """Whether a connection's handshake failed (``syn``) and whether it was rejected (``rej``), as 0 or 1."""
    marked = lambda flags, name: F.coalesce(F.col("flag").isin(*flags), F.lit(False)).cast("long").alias(name)
    return [marked(SYN_ERRORS, "syn"), marked(REJECTED, "rej")]


def _sliding_counts(rows: DataFrame, window: int, length: int) -> DataFrame:
    """Counts over the rows whose ``at`` is at most ``window`` below a row's own and not above it.

    ``rows`` holds ``conn_id, dst_host, service, syn, rej`` and ``at``, a whole number.  Adds the number
    of rows, failed handshakes and rejections with the same host (``n, n_syn, n_rej``) and with the
    same service (``srv_n, srv_syn, srv_rej``), and the rows that share both (``both``).  Slices are
    ``length`` long, at least as long as the window.
    """
    if length < window:
        raise ValueError("a slice must be at least as long as the window")
    rows = rows.withColumn("slice", F.expr(f"(at - pmod(at, {length})) div {length}"))
    gone = F.col("at") + window + 1
    last = F.expr(f"slice * {length}") + length - 1  # the slice's last moment
    event = lambda when, at, change, slice: F.when(
        when, F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"), slice.alias("slice"))
    )
    always, here, after = F.lit(True), F.col("slice"), F.col("slice") + 1
    events = F.array_compact(F.array(
        event(always, F.col("at"), 1, here),
        event(gone <= last, gone, -1, here),
        event(gone > last + 1, F.col("at"), 1, after),
        event(gone > last + 1, gone, -1, after),
    ))
    rows = rows.select("conn_id", "dst_host", "service", "syn", "rej", F.col("slice").alias("own_slice"), F.explode(events).alias("e"))
    rows = rows.select("conn_id", "dst_host", "service", "syn", "rej", "own_slice", "e.*")

    def counted(*keys: str) -> tuple[Column, Column, Column]:
        """Connections, failed handshakes and rejections in the window among rows with equal keys."""
        frame = Window.partitionBy(*keys, "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return tuple(F.sum(F.col("change") * weight).over(frame) for weight in (F.lit(1), F.col("syn"), F.col("rej")))

    n, syn, rej = counted("dst_host")
    both, _, _ = counted("dst_host", "service")
    srv_n, srv_syn, srv_rej = counted("service")
    rows = rows.select("*", n.alias("n"), syn.alias("n_syn"), rej.alias("n_rej"), both.alias("both"))
    rows = rows.select("*", srv_n.alias("srv_n"), srv_syn.alias("srv_syn"), srv_rej.alias("srv_rej"))
    return rows.where((F.col("change") == 1) & (F.col("slice") == F.col("own_slice")))


def traffic_window_features(
    conns: DataFrame, seconds: int = WINDOW_SECONDS, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """``(conn_id, count, srv_count, ...)``: the nine fields for every connection.

    ``conns`` holds one row per connection with ``start_ts``, ``dst_host``, ``service`` and
    ``flag``.  A window holds the connection itself and all that started at most
    ``seconds`` before it and not later.  Fields about a host are null where ``dst_host``
    is, fields about a service where ``service`` is; nulls of other connections count as
    another host or service.
    """
    rows = conns.select("conn_id", "dst_host", "service", F.unix_micros("start_ts").alias("at"), *_failures())
    rows = _sliding_counts(rows, seconds * 1_000_000, slice_seconds * 1_000_000)
    host, service = F.col("dst_host").isNotNull(), F.col("service").isNotNull()
    share = lambda known, part, whole: F.when(known, F.col(part) / F.col(whole))
    same = share(host & service, "both", "n")
    return rows.select(
        "conn_id",
        F.when(host, F.col("n")).alias("count"),
        F.when(service, F.col("srv_n")).alias("srv_count"),
        share(host, "n_syn", "n").alias("serror_rate"),
        share(service, "srv_syn", "srv_n").alias("srv_serror_rate"),
        share(host, "n_rej", "n").alias("rerror_rate"),
        share(service, "srv_rej", "srv_n").alias("srv_rerror_rate"),
        same.alias("same_srv_rate"),
        (1 - same).alias("diff_srv_rate"),
        F.when(host & service, (F.col("srv_n") - F.col("both")) / F.col("srv_n")).alias("srv_diff_host_rate"),
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``at``: each row's place in the order of ``start_ts``, then ``conn_id``, from 1.

    Ranges of the order are numbered side by side; the sizes of the ranges before are added.
    """
    rows = cut_lineage(rows.repartitionByRange("start_ts", "conn_id").withColumn("range", F.spark_partition_id()))
    sizes = rows.groupBy("range").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("range")) - F.col("size")  # one row for each range
    within = F.row_number().over(Window.partitionBy("range").orderBy("start_ts", "conn_id"))
    placed = rows.withColumn("within", within).join(bounded_broadcast(sizes.select("range", before.alias("before"))), "range")
    return placed.withColumn("at", F.col("before") + F.col("within"))


def host_history_features(conns: DataFrame, history: int = HISTORY, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``(conn_id, dst_host_count, dst_host_srv_count, ...)``: nine fields about the connections just before.

    ``conns`` is as for ``traffic_window_features``.  A history holds the ``history`` connections
    directly before one by ``start_ts``, then ``conn_id``, whatever their host.  Shares of nothing are 0.
    Nulls count as there.
    """
    rows = _numbered(conns.select("conn_id", "start_ts", "dst_host", "service", *_failures()))
    rows = _sliding_counts(rows, history, slice_rows)
    # The counts include the connection itself, which is no part of its history.
    own = {"n": F.lit(1), "both": F.lit(1), "srv_n": F.lit(1), "n_syn": F.col("syn"), "srv_syn": F.col("syn"), "n_rej": F.col("rej"), "srv_rej": F.col("rej")}
    rows = rows.withColumns({name: F.col(name) - part for name, part in own.items()})
    host, service = F.col("dst_host").isNotNull(), F.col("service").isNotNull()
    share = lambda known, part, whole: F.when(known, F.coalesce(F.try_divide(part, F.col(whole)), F.lit(0.0)))
    return rows.select(
        "conn_id",
        F.when(host, F.col("n")).alias("dst_host_count"),
        F.when(service, F.col("srv_n")).alias("dst_host_srv_count"),
        share(host & service, F.col("both"), "n").alias("dst_host_same_srv_rate"),
        share(host & service, F.col("n") - F.col("both"), "n").alias("dst_host_diff_srv_rate"),
        share(host & service, F.col("srv_n") - F.col("both"), "srv_n").alias("dst_host_srv_diff_host_rate"),
        share(host, F.col("n_syn"), "n").alias("dst_host_serror_rate"),
        share(service, F.col("srv_syn"), "srv_n").alias("dst_host_srv_serror_rate"),
        share(host, F.col("n_rej"), "n").alias("dst_host_rerror_rate"),
        share(service, F.col("srv_rej"), "srv_n").alias("dst_host_srv_rerror_rate"),
    )


# Plain SQL (DuckDB dialect) stating the same result over a view named ``conn_log``.
TRAFFIC_WINDOW_FEATURES_SQL = """
WITH c AS (
  SELECT DISTINCT conn_id, start_ts, dst_host, service,
         CAST(coalesce(flag IN ('S0', 'S1', 'S2', 'S3'), false) AS INTEGER) AS syn,
         CAST(coalesce(flag = 'REJ', false) AS INTEGER) AS rej
  FROM conn_log),
w AS (
  SELECT *, count(*) OVER host AS n, sum(syn) OVER host AS n_syn, sum(rej) OVER host AS n_rej,
         count(*) OVER pair AS both_n,
         count(*) OVER srv AS s, sum(syn) OVER srv AS s_syn, sum(rej) OVER srv AS s_rej
  FROM c WINDOW
    host AS (PARTITION BY dst_host ORDER BY start_ts RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW),
    pair AS (PARTITION BY dst_host, service ORDER BY start_ts RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW),
    srv AS (PARTITION BY service ORDER BY start_ts RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW))
SELECT conn_id,
       CASE WHEN dst_host IS NOT NULL THEN n END AS count,
       CASE WHEN service IS NOT NULL THEN s END AS srv_count,
       CASE WHEN dst_host IS NOT NULL THEN n_syn / n END AS serror_rate,
       CASE WHEN service IS NOT NULL THEN s_syn / s END AS srv_serror_rate,
       CASE WHEN dst_host IS NOT NULL THEN n_rej / n END AS rerror_rate,
       CASE WHEN service IS NOT NULL THEN s_rej / s END AS srv_rerror_rate,
       CASE WHEN dst_host IS NOT NULL AND service IS NOT NULL THEN both_n / n END AS same_srv_rate,
       CASE WHEN dst_host IS NOT NULL AND service IS NOT NULL THEN 1 - both_n / n END AS diff_srv_rate,
       CASE WHEN dst_host IS NOT NULL AND service IS NOT NULL THEN (s - both_n) / s END AS srv_diff_host_rate
FROM w
"""

HOST_HISTORY_FEATURES_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (ORDER BY start_ts, conn_id) AS place FROM (
    SELECT DISTINCT conn_id, start_ts, dst_host, service,
           CAST(coalesce(flag IN ('S0', 'S1', 'S2', 'S3'), false) AS INTEGER) AS syn,
           CAST(coalesce(flag = 'REJ', false) AS INTEGER) AS rej
    FROM conn_log)),
w AS (
  SELECT *, count(*) OVER host AS n, sum(syn) OVER host AS n_syn, sum(rej) OVER host AS n_rej,
         count(*) OVER pair AS both_n,
         count(*) OVER srv AS s, sum(syn) OVER srv AS s_syn, sum(rej) OVER srv AS s_rej
  FROM c WINDOW
    host AS (PARTITION BY dst_host ORDER BY place RANGE BETWEEN 255 PRECEDING AND 1 PRECEDING),
    pair AS (PARTITION BY dst_host, service ORDER BY place RANGE BETWEEN 255 PRECEDING AND 1 PRECEDING),
    srv AS (PARTITION BY service ORDER BY place RANGE BETWEEN 255 PRECEDING AND 1 PRECEDING))
SELECT conn_id,
       CASE WHEN dst_host IS NOT NULL THEN n END AS dst_host_count,
       CASE WHEN service IS NOT NULL THEN s END AS dst_host_srv_count,
       CASE WHEN dst_host IS NOT NULL AND service IS NOT NULL THEN coalesce(both_n / nullif(n, 0), 0) END AS dst_host_same_srv_rate,
       CASE WHEN dst_host IS NOT NULL AND service IS NOT NULL THEN coalesce((n - both_n) / nullif(n, 0), 0) END AS dst_host_diff_srv_rate,
       CASE WHEN dst_host IS NOT NULL AND service IS NOT NULL THEN coalesce((s - both_n) / nullif(s, 0), 0) END AS dst_host_srv_diff_host_rate,
       CASE WHEN dst_host IS NOT NULL THEN coalesce(n_syn / nullif(n, 0), 0) END AS dst_host_serror_rate,
       CASE WHEN service IS NOT NULL THEN coalesce(s_syn / nullif(s, 0), 0) END AS dst_host_srv_serror_rate,
       CASE WHEN dst_host IS NOT NULL THEN coalesce(n_rej / nullif(n, 0), 0) END AS dst_host_rerror_rate,
       CASE WHEN service IS NOT NULL THEN coalesce(s_rej / nullif(s, 0), 0) END AS dst_host_srv_rerror_rate
FROM w
"""
