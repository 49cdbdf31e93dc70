"""Standardisation with population standard deviations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Standardizer:
    """Per-feature mean and population sd; a constant feature maps to 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...]

    def columns(self):
        """Standardised feature columns, named as the features."""
        out = []
        for name, mean, sd in zip(self.features, self.means, self.sds):
            if sd is None or sd == 0:
                out.append(F.lit(0.0).alias(name))
            else:
                out.append(((F.col(name) - F.lit(mean)) / F.lit(sd)).alias(name))
        return out

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return df.select(*keep, *self.columns())

    def to_dict(self) -> dict:
        return {"features": list(self.features), "means": list(self.means), "sds": list(self.sds)}

    @classmethod
    def from_dict(cls, d: dict) -> "Standardizer":
        return cls(tuple(d["features"]), tuple(d["means"]), tuple(d["sds"]))


def fit_standardizer(df: DataFrame, features: Sequence[str]) -> Standardizer:
    """Fleet-wide mean and population sd of each feature, in one aggregate."""
    row = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)],
    ).first()
    means = tuple(float(row[f"m_{i}"]) for i in range(len(features)))
    sds = tuple(float(row[f"s_{i}"] or 0.0) for i in range(len(features)))
    return Standardizer(tuple(features), means, sds)
