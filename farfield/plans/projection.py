"""Three-dimensional views of clustered connections.

A seeded Gaussian matrix projects each raw feature vector to three
coordinates for plotting.  The d × 3 matrix is model-sized and inlined into
the projection, so each coordinate is an unrolled dot product in generated
code; only the view's rows, never the connections, reach a plotting tool.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gaussian_matrix(dims: int, seed: int = 42) -> np.ndarray:
    """A d × 3 standard normal matrix with each row scaled to unit length."""
    rng = np.random.default_rng(seed)
    m = rng.standard_normal((dims, 3))
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return m / norms


def project_3d(
    df: DataFrame, dims: int, seed: int = 42, features: str = "features",
    keep: tuple[str, ...] = ("conn_id", "cluster"),
) -> DataFrame:
    """``keep`` columns plus ``x, y, z``: the projected coordinates."""
    m = gaussian_matrix(dims, seed)
    f = F.col(features)
    axes = []
    for j, name in enumerate("xyz"):
        total = F.lit(0.0)
        for i in range(dims):
            total = total + f.getItem(i) * F.lit(float(m[i, j]))
        axes.append(total.alias(name))
    return df.select(*[c for c in keep if c in df.columns], *axes)
