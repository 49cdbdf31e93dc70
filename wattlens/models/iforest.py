"""Isolation forest (Liu, Ting and Zhou, 2008) grown and applied on Spark.

Fitting: each tree draws ``min(sample, N)`` rows without replacement by the
smallest seeded hash of (seed, tree, row key), so the draw does not depend on
partitioning. Rows whose hash for a tree falls below a cut-off sized for a
generous margin are the only candidates shuffled; if any tree is short of
candidates the cut-off is lifted, so the draw stays exact. The per-tree top-k
plans as a window group limit (a partial top-k before the shuffle). Each tree
is grown from its at most 256 rows in ``applyInPandas``.

Scoring: the forest (at most ``trees * (2 * sample - 1)`` nodes) is broadcast
and every batch of rows walks all trees with vectorised NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, depth int, size long"
)


def average_path_length(m):
    """c(m): average path length of an unsuccessful search in a binary search tree of m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def _unit_hash(seed: int, tree, keys: Sequence[str]):
    h = F.xxhash64(F.lit(seed), tree, *[F.col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def _grow(features: list[str], seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_u", "_k"], kind="mergesort")
        x = pdf[features].to_numpy(dtype=float)
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        psi = len(x)
        max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        rows_out = []
        stack = [(0, np.arange(psi), 0)]
        next_id = 1
        while stack:
            node, rows, depth = stack.pop()
            sub = x[rows]
            if depth >= max_depth or len(rows) <= 1:
                rows_out.append((tree, node, -1, np.nan, -1, -1, depth, len(rows)))
                continue
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size == 0:
                rows_out.append((tree, node, -1, np.nan, -1, -1, depth, len(rows)))
                continue
            f = int(rng.choice(usable))
            thr = float(rng.uniform(lo[f], hi[f]))
            if thr <= lo[f]:
                thr = float(np.nextafter(lo[f], hi[f]))
            go_left = sub[:, f] < thr
            left_id, right_id = next_id, next_id + 1
            next_id += 2
            rows_out.append((tree, node, f, thr, left_id, right_id, depth, len(rows)))
            stack.append((right_id, rows[~go_left], depth + 1))
            stack.append((left_id, rows[go_left], depth + 1))
        return pd.DataFrame(
            rows_out, columns=["tree", "node", "feature", "threshold", "left", "right", "depth", "size"]
        )

    return grow


@dataclass
class Forest:
    """A fitted forest as flat node arrays (one set per tree) and its sample size."""

    features: tuple[str, ...]
    sample_size: int
    nodes: pd.DataFrame

    @property
    def trees(self) -> int:
        return int(self.nodes["tree"].nunique())

    def arrays(self) -> list[tuple[np.ndarray, ...]]:
        out = []
        for _, t in self.nodes.sort_values(["tree", "node"]).groupby("tree", sort=True):
            size = int(t["node"].max()) + 1
            feat = np.full(size, -1, dtype=np.int64)
            thr = np.zeros(size)
            left = np.zeros(size, dtype=np.int64)
            right = np.zeros(size, dtype=np.int64)
            depth = np.zeros(size)
            leaf_len = np.zeros(size)
            idx = t["node"].to_numpy()
            feat[idx] = t["feature"].to_numpy()
            thr[idx] = np.nan_to_num(t["threshold"].to_numpy())
            left[idx] = t["left"].to_numpy()
            right[idx] = t["right"].to_numpy()
            depth[idx] = t["depth"].to_numpy()
            leaf_len[idx] = average_path_length(t["size"].to_numpy())
            out.append((feat, thr, left, right, depth + leaf_len))
        return out


def mean_path_length(x: np.ndarray, arrays: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Mean over trees of the depth reached by each row plus c(rows left in its leaf)."""
    n = x.shape[0]
    total = np.zeros(n)
    rows = np.arange(n)
    for feat, thr, left, right, leaf_value in arrays:
        node = np.zeros(n, dtype=np.int64)
        while True:
            f = feat[node]
            inner = f >= 0
            if not inner.any():
                break
            value = x[rows, np.where(inner, f, 0)]
            nxt = np.where(value < thr[node], left[node], right[node])
            node = np.where(inner, nxt, node)
        total += leaf_value[node]
    return total / max(len(arrays), 1)


def fit_isolation_forest(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    trees: int = 100,
    sample: int = 256,
    seed: int = 42,
    margin: float = 4.0,
    rows: int | None = None,
) -> Forest:
    """Grow ``trees`` isolation trees, each on ``min(sample, N)`` rows drawn without replacement.

    ``rows`` is N when the caller already knows it (saves a counting pass).
    """
    features = list(features)
    n = df.count() if rows is None else rows
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(sample, n)
    key_text = F.concat_ws("\u0001", *[F.col(k).cast("string") for k in keys])
    cutoff = min(1.0, margin * psi / n + 64.0 / n)

    def candidates(limit: float) -> DataFrame:
        picked = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: _unit_hash(seed, t, keys) < F.lit(limit))
        return df.select(*keys, *features, F.explode(picked).alias("tree")).withColumn(
            "_u", _unit_hash(seed, F.col("tree"), keys)
        ).withColumn("_k", key_text)

    def grow(pool: DataFrame) -> pd.DataFrame:
        rank = F.row_number().over(Window.partitionBy("tree").orderBy("_u", "_k"))
        drawn = pool.withColumn("_r", rank).where(F.col("_r") <= psi).select("tree", "_u", "_k", *features)
        return drawn.groupBy("tree").applyInPandas(_grow(features, seed), NODE_SCHEMA).toPandas()

    nodes = grow(candidates(cutoff))
    roots = nodes[nodes["node"] == 0]
    if cutoff < 1.0 and (len(roots) < trees or (roots["size"] < psi).any()):
        # A tree found fewer than psi candidates below the cut-off: draw again from all rows.
        nodes = grow(candidates(1.0))
    return Forest(tuple(features), psi, nodes)


def path_length_udf(spark, forest: Forest):
    """A vectorised UDF of the feature columns giving the mean path length over the forest."""
    shared = spark.sparkContext.broadcast(forest.arrays())

    @F.pandas_udf(T.DoubleType())
    def mean_depth(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        return pd.Series(mean_path_length(x, shared.value))

    return mean_depth


def isolation_score(spark, df: DataFrame, forest: Forest, name: str = "raw_score") -> DataFrame:
    """Adds the raw score ``-2^(-mean path length / c(sample size))``: lower is more isolated."""
    udf = path_length_udf(spark, forest)
    c_psi = float(average_path_length([forest.sample_size])[0]) or 1.0
    h = udf(*[F.col(c) for c in forest.features])
    return df.withColumn(name, -F.pow(F.lit(2.0), -h / F.lit(c_psi)))
