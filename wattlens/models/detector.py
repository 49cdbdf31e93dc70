"""Segment anomaly detector: standardise -> PCA -> isolation forest -> contamination threshold.

``fit_detector`` fits all stages on a segment feature table (one row per
segment of every meter) and returns a ``SegmentDetector`` holding only small
parameters; ``score`` applies them to any feature table, batch or stream.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.models.iforest import NODE_SCHEMA, Forest, fit_isolation_forest, isolation_score
from wattlens.models.pca import Components, fit_pca
from wattlens.models.scaling import Standardizer, fit_standardizer
from wattlens.operators.quantiles import exact_quantile
from wattlens.sources.sinks import path_exists, read_text, write_table, write_text

# Detector settings shared by the serving and the offline model.
TREES = 100
SAMPLE = 256
SEED = 42
COMPONENTS = 5
CONTAMINATION = 0.01

SEGMENT_KEYS = ("meter_id", "segment_id")


@dataclass
class SegmentDetector:
    scaler: Standardizer
    components: Components
    forest: Forest
    threshold: float
    segments: int
    contamination: float = CONTAMINATION

    @property
    def pc_names(self) -> list[str]:
        return [f"pc{j + 1}" for j in range(self.components.k)]

    def standardize(self, features: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
        return self.scaler.transform(features, keys)

    def project(self, features: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
        return self.standardize(features, keys).select(*keys, *self.components.projection())

    def raw_scores(self, spark: SparkSession, features: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
        return isolation_score(spark, self.project(features, keys), self.forest)

    def score(self, spark: SparkSession, features: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
        """Adds ``raw_score``, ``anomaly_score = raw - threshold`` and ``anomaly`` (1 below 0)."""
        raw = self.raw_scores(spark, features, keys)
        rel = F.col("raw_score") - F.lit(self.threshold)
        return raw.withColumn("anomaly_score", rel).withColumn("anomaly", F.when(rel < 0, 1).otherwise(0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the parameters (JSON) and the forest nodes (Parquet) under ``path`` on the cluster file system."""
        meta = {
            "scaler": self.scaler.to_dict(),
            "components": self.components.to_dict(),
            "forest_features": list(self.forest.features),
            "sample_size": self.forest.sample_size,
            "threshold": self.threshold,
            "segments": self.segments,
            "contamination": self.contamination,
        }
        write_table(spark.createDataFrame(self.forest.nodes, NODE_SCHEMA), f"{path}/forest_nodes")
        write_text(spark, f"{path}/detector.json", json.dumps(meta, indent=1))

    @classmethod
    def exists(cls, spark: SparkSession, path: str) -> bool:
        return path_exists(spark, f"{path}/detector.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentDetector":
        meta = json.loads(read_text(spark, f"{path}/detector.json"))
        nodes = spark.read.parquet(f"{path}/forest_nodes").toPandas()
        forest = Forest(tuple(meta["forest_features"]), int(meta["sample_size"]), nodes)
        return cls(
            Standardizer.from_dict(meta["scaler"]),
            Components.from_dict(meta["components"]),
            forest,
            float(meta["threshold"]),
            int(meta["segments"]),
            float(meta["contamination"]),
        )


def fit_detector(
    spark: SparkSession,
    features: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = SEGMENT_KEYS,
    k: int = COMPONENTS,
    trees: int = TREES,
    sample: int = SAMPLE,
    seed: int = SEED,
    contamination: float = CONTAMINATION,
) -> tuple[SegmentDetector, DataFrame]:
    """Fit every stage on ``features`` (checkpointed by the caller); returns the model and segment scores.

    The projected table and the scores are checkpointed so the quantile
    search and the later joins reuse them instead of recomputing the forest.
    """
    scaler = fit_standardizer(features, names)
    scaled = scaler.transform(features, keys)
    comps = fit_pca(scaled, list(names), k=k)
    projected = scaled.select(*keys, *comps.projection()).checkpoint()
    segments = comps.rows
    forest = fit_isolation_forest(projected, [f"pc{j + 1}" for j in range(k)], keys, trees, sample, seed, rows=segments)
    raw = isolation_score(spark, projected, forest).checkpoint()
    threshold = exact_quantile(raw, "raw_score", contamination, total=segments)
    model = SegmentDetector(scaler, comps, forest, float(threshold), segments, contamination)
    rel = F.col("raw_score") - F.lit(model.threshold)
    scored = raw.withColumn("anomaly_score", rel).withColumn("anomaly", F.when(rel < 0, 1).otherwise(0))
    return model, scored
