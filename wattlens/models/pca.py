"""Principal components from a distributed covariance aggregate.

The population covariance of the (standardised) features is one aggregate of
``covar_pop`` over all feature pairs; its eigen-decomposition is a tiny dense
problem solved with NumPy. Each component is signed so that its loading of
largest magnitude is positive, which makes the projection reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Components:
    features: tuple[str, ...]
    vectors: tuple[tuple[float, ...], ...]  # k rows, one unit vector per component
    eigenvalues: tuple[float, ...]  # all eigenvalues, descending
    rows: int = 0  # rows the components were fitted on

    @property
    def k(self) -> int:
        return len(self.vectors)

    def projection(self, prefix: str = "pc") -> list:
        """Columns ``pc1 .. pck``: dot products of the features with each component."""
        cols = []
        for j, vec in enumerate(self.vectors):
            expr = None
            for name, w in zip(self.features, vec):
                term = F.col(name) * F.lit(float(w))
                expr = term if expr is None else expr + term
            cols.append(expr.alias(f"{prefix}{j + 1}"))
        return cols

    def explained_ratio(self) -> list[float]:
        total = float(sum(self.eigenvalues))
        return [ev / total if total else 0.0 for ev in self.eigenvalues[: self.k]]

    def to_dict(self) -> dict:
        return {
            "features": list(self.features),
            "vectors": [list(v) for v in self.vectors],
            "eigenvalues": list(self.eigenvalues),
            "rows": self.rows,
        }

    @classmethod
    def from_dict(cls, d: dict) -> "Components":
        return cls(tuple(d["features"]), tuple(tuple(v) for v in d["vectors"]), tuple(d["eigenvalues"]), int(d.get("rows", 0)))


def covariance_matrix(df: DataFrame, features: Sequence[str], with_count: bool = False):
    """Population covariance of ``features`` from one aggregate (``p(p+1)/2`` pair terms).

    With ``with_count`` the row count, taken by the same aggregate, is returned too.
    """
    p = len(features)
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i in range(p):
        for j in range(i, p):
            exprs.append(F.covar_pop(features[i], features[j]).alias(f"c_{i}_{j}"))
    row = df.agg(*exprs).first()
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = float(row[f"c_{i}_{j}"] or 0.0)
    return (cov, int(row["_rows"])) if with_count else cov


def fit_pca(df: DataFrame, features: Sequence[str], k: int = 5, min_rows: int = 5) -> Components:
    """Top ``k`` principal components of ``features``; at least ``min_rows`` rows are required."""
    cov, n = covariance_matrix(df, features, with_count=True)
    if n < min_rows:
        raise ValueError(f"PCA with {k} components needs at least {min_rows} rows, got {n}")
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = []
    for j in range(k):
        v = vectors[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(tuple(float(x) for x in v))
    return Components(tuple(features), tuple(comps), tuple(float(x) for x in values), n)
