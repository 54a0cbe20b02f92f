"""Key-based sampling.

A sample chosen by ``rand()`` depends on how rows are split into partitions.
Hashing a stable key instead gives every delivery of a record the same
decision on any cluster layout, and a larger fraction always keeps a superset
of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def key_unit_hash(key: Column | str) -> Column:
    """The first 32 bits of ``md5(str(key))`` scaled to [0, 1)."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(k.cast("string")), 1, 8), 16, 10).cast("long")
    return h.cast("double") / F.lit(_TWO_32)


def keep_by_key(key: Column | str, fraction: float) -> Column:
    """True for keys whose unit hash falls below ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return key_unit_hash(key) < F.lit(float(fraction))
