"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one. In each of several tables, random
projections cut into steps of equal width give a vector's bucket; close
vectors share a bucket in at least one table with high probability. Within a
bucket all cosines are computed exactly. Equal vectors are joined before and
counted by their number. A bucket with many vectors is compared in pairs of
blocks, each in a task of its own, and none is cut short.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.links import components, in_blocks, sorted_groups
from wattlens.llm.storage import map_batches, stored


class StableHashes:
    """Buckets for unit vectors; the same on every machine."""

    def __init__(self, tables: int, projections: int, width: float):
        self.shape, self.width, self.drawn = (tables, projections), width, {}

    def __call__(self, unit: np.ndarray) -> np.ndarray:
        """For each vector one bucket number in each table."""
        size = unit.shape[1]
        if size not in self.drawn:
            rng = np.random.default_rng(size)
            odd = rng.integers(0, 2**63, self.shape, np.uint64) * np.uint64(2) + np.uint64(1)
            self.drawn[size] = rng.standard_normal((size, self.shape[0] * self.shape[1])), rng.uniform(0, self.width, self.shape), odd
        lines, shift, odd = self.drawn[size]
        steps = np.floor(((unit @ lines).reshape(-1, *self.shape) + shift) / self.width).astype(np.int64).astype(np.uint64)
        mixed = (steps * odd).sum(2, dtype=np.uint64)
        mixed ^= mixed >> np.uint64(29)
        return (mixed * np.uint64(0xBF58476D1CE4E5B9) + np.arange(self.shape[0], dtype=np.uint64)).view(np.int64)


def unit_vectors(data: np.ndarray) -> np.ndarray:
    vectors = np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def compare(group: dict[str, np.ndarray], hashes: StableHashes, least: float) -> dict[str, np.ndarray] | None:
    """For each vector of a bucket, or of two blocks of it, how many it links to that no earlier table found, and the smallest of its group here."""
    unit, ids, copies, side = unit_vectors(group["vector"]), group["point"], group["copies"], group["side"]
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    if side.min() != side.max():
        near &= side[:, None] != side[None, :]
    a, b = np.nonzero(near)
    if not len(a):
        return None
    table, buckets = int(group["table"][0]), hashes(unit)
    first = ~(buckets[a, :table] == buckets[b, :table]).any(1)
    links = np.bincount(a[first], copies[b[first]], len(ids)).astype(np.int64)
    label = ids.copy()
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        if (low == label).all():
            break
        label = low
    hit = near.any(1)
    return {"point": ids[hit], "links": links[hit], "label": label[hit]}


def vector_links(
    vectors: DataFrame, least: float = 0.93, tables: int = 20, projections: int = 8, width: float = 2.0, block: int = 1000, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Per row: its key, ``n_links``, ``component_id`` and ``kept``.

    Rows link when their labels are equal and their cosine is at least
    ``least``. With the default hashes a pair at cosine 0.93 is found with
    probability 0.998, a closer one more surely; no pair below is linked.
    Rows with a null label, or a vector that is null, zero, or holds a null or
    an endless number, link with nothing, as do vectors of unequal length.
    Keys are whole numbers; rows that repeat one are rows of their own.
    """
    hashes = StableHashes(tables, projections, width)

    def read(batches):
        for batch in batches:
            digests, data = [], []
            for values in batch["vector"].to_pylist():
                array = np.array(values if values and None not in values else [0.0], np.float64) + 0.0
                sound = np.isfinite(array).all() and array.any()
                data.append(array.tobytes() if sound else None)
                digests.append(int.from_bytes(hashlib.blake2b(array.tobytes(), digest_size=8).digest(), "little", signed=True) if sound else None)
            yield {"key": batch["key"], "space": batch["space"], "digest": digests, "data": data}

    named = vectors.select(F.col(key).cast("long").alias("key"), F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("space"), F.col(vector).alias("vector"))
    rows = stored(map_batches(named, read, "key long, space long, digest long, data binary"), "vectors")
    rows = rows.withColumn("point", F.when(F.col("space").isNotNull() & F.col("digest").isNotNull(), F.xxhash64("space", "digest")))
    points = stored(rows.where("point is not null").groupBy("point", "space").agg(F.count("*").alias("copies"), F.any_value("data").alias("vector")), "vector-points")

    def bucketed(batches):
        for batch in batches:
            size = batch["vector"].to_pandas().str.len().to_numpy()
            for n in np.unique(size):
                part = batch.filter(size == n)
                found = hashes(unit_vectors(part["vector"].to_numpy(zero_copy_only=False)))
                yield {"point": part["point"], "buckets": list(found)}

    keys = stored(map_batches(points.select("point", "vector"), bucketed, "point long, buckets array<long>"), "vector-buckets")
    placed = keys.join(points, "point").select("space", F.posexplode("buckets").alias("table", "bucket"), "point", "copies", "vector", F.octet_length("vector").alias("size"))
    place = ["space", "size", "table", "bucket"]
    group = [*place, "low", "high"]

    def compared(batches):
        for rows in sorted_groups(batches, group):
            found = compare(rows, hashes, least)
            if found is not None:
                yield found

    found = stored(map_batches(in_blocks(placed, place, "point", block), compared, "point long, links long, label long"), "vector-links")
    joined = components(found.select(F.col("point").alias("a"), F.col("label").alias("b"))).withColumnRenamed("node", "point")
    counted = points.select("point", "copies").join(found.groupBy("point").agg(F.sum("links").alias("links")), "point", "left").join(joined, "point", "left")
    counted = stored(counted.select("point", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "point").alias("component")), "vector-components")
    members = rows.select("key", "point").join(counted, "point", "left")
    first = members.where("component is not null").groupBy("component").agg(F.min("key").alias("first"))
    out = members.join(first, "component", "left").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("first", "key").alias("component_id"))
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
