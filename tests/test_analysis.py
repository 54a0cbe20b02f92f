"""The whole analysis writes every step's result and leaves no shared tables behind."""

from __future__ import annotations

import os

import pytest
from farfield.session import checkpoint_root, materialize, temporary_tables
from farfield.sources import tables


def _tables(spark) -> set[str]:
    folder = os.path.join(checkpoint_root(spark), "farfield")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_temporary_tables_go_after_an_error_too(spark):
    kept = materialize(spark.range(3), spark, "kept")
    before = _tables(spark)
    with pytest.raises(RuntimeError), temporary_tables(spark):
        assert materialize(spark.range(5), spark, "passing").count() == 5
        assert len(_tables(spark)) == len(before) + 1
        raise RuntimeError("made up for the test")
    assert _tables(spark) == before
    assert kept.count() == 3
