"""Column expressions over connection labels.

Capture systems spell one label several ways: ``smurf.``, ``smurf``,
``SMURF.`` or ``smurf. ``.  Every report groups by a canonical *label key*
so that these variants fall together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL = "normal"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_key(label: Column | str = "label") -> Column:
    """Trimmed, lower-cased label without one trailing dot; null when empty."""
    trimmed = F.lower(F.trim(_col(label), F.lit(" \t\n\x0b\x0c\r")))
    key = F.regexp_replace(trimmed, r"\.$", "")
    return F.when(key != "", key)


def is_attack(key: Column | str = "label_key") -> Column:
    """True for a labelled connection whose key is not ``normal``.

    Unlabelled connections are not attacks; the result is never null.
    """
    k = _col(key)
    return F.coalesce(k != F.lit(NORMAL), F.lit(False))
