"""Layout of a network connection record.

A connection record has 42 positional fields: 41 features describing one
connection between two hosts, then the label the capture system assigned.
Delivered logs add a record id, timestamps and the destination address in
front of them.  Everything else in the library refers to columns through the
lists defined here, so a different feed only needs a different layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 positional fields of the connection format, in delivery order,
# with their declared Spark types.
CONNECTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("duration", T.IntegerType()),
    ("protocol_type", T.StringType()),
    ("service", T.StringType()),
    ("flag", T.StringType()),
    ("src_bytes", T.LongType()),
    ("dst_bytes", T.LongType()),
    ("land", T.IntegerType()),
    ("wrong_fragment", T.IntegerType()),
    ("urgent", T.IntegerType()),
    ("hot", T.IntegerType()),
    ("num_failed_logins", T.IntegerType()),
    ("logged_in", T.IntegerType()),
    ("num_compromised", T.IntegerType()),
    ("root_shell", T.IntegerType()),
    ("su_attempted", T.IntegerType()),
    ("num_root", T.IntegerType()),
    ("num_file_creations", T.IntegerType()),
    ("num_shells", T.IntegerType()),
    ("num_access_files", T.IntegerType()),
    ("num_outbound_cmds", T.IntegerType()),
    ("is_host_login", T.IntegerType()),
    ("is_guest_login", T.IntegerType()),
    ("count", T.IntegerType()),
    ("srv_count", T.IntegerType()),
    ("serror_rate", T.DoubleType()),
    ("srv_serror_rate", T.DoubleType()),
    ("rerror_rate", T.DoubleType()),
    ("srv_rerror_rate", T.DoubleType()),
    ("same_srv_rate", T.DoubleType()),
    ("diff_srv_rate", T.DoubleType()),
    ("srv_diff_host_rate", T.DoubleType()),
    ("dst_host_count", T.IntegerType()),
    ("dst_host_srv_count", T.IntegerType()),
    ("dst_host_same_srv_rate", T.DoubleType()),
    ("dst_host_diff_srv_rate", T.DoubleType()),
    ("dst_host_same_src_port_rate", T.DoubleType()),
    ("dst_host_srv_diff_host_rate", T.DoubleType()),
    ("dst_host_serror_rate", T.DoubleType()),
    ("dst_host_srv_serror_rate", T.DoubleType()),
    ("dst_host_rerror_rate", T.DoubleType()),
    ("dst_host_srv_rerror_rate", T.DoubleType()),
    ("label", T.StringType()),
]

FIELD_NAMES: list[str] = [name for name, _ in CONNECTION_FIELDS]
FIELD_TYPES: dict[str, T.DataType] = dict(CONNECTION_FIELDS)

LABEL = "label"
CATEGORICAL_FIELDS: list[str] = ["protocol_type", "service", "flag"]
NUMERIC_FIELDS: list[str] = [
    n for n in FIELD_NAMES if n not in CATEGORICAL_FIELDS and n != LABEL
]
RATE_FIELDS: list[str] = [
    n for n in NUMERIC_FIELDS if isinstance(FIELD_TYPES[n], T.DoubleType)
]
COUNTER_FIELDS: list[str] = [n for n in NUMERIC_FIELDS if n not in RATE_FIELDS]

# Columns a delivered connection log carries in front of the 42 fields.
LOG_PREFIX: list[tuple[str, T.DataType]] = [
    ("conn_id", T.LongType()),
    ("start_ts", T.TimestampType()),
    ("received_ts", T.TimestampType()),
    ("dst_host", T.StringType()),
]

CONNECTION_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CONNECTION_FIELDS]
)
CONN_LOG_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LOG_PREFIX + CONNECTION_FIELDS]
)
CONN_LOG_COLUMNS: list[str] = [f.name for f in CONN_LOG_SCHEMA.fields]

assert len(FIELD_NAMES) == 42
assert len(NUMERIC_FIELDS) == 38
assert len(RATE_FIELDS) == 15
