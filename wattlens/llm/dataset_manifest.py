"""A manifest that proves which records a dataset holds: a Merkle tree over the records' digests.

Every group of records (a language, say) has a tree of its own, and a tree
over the groups' roots gives the dataset's root. A parent is the SHA-256 of
its two children's digests as hexadecimal text; a last node without a partner
is hashed alone.

The nodes lie in append-only logs. A tree is cut into aligned parts of
``PART`` leaves, each built by itself: it writes a node as soon as the node's
children are there. The place of any node in its log follows from the sizes of
the subtrees before it, so siblings are read without a search. The parts'
roots are the leaves of the next tier, until one part holds the rest.
"""

from __future__ import annotations

import binascii
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlens.llm.storage import map_batches, small, stored
from wattlens.operators.running import running_sums

PART = 1024
STEPS = "array<struct<left: string, right: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record's values, each with its length in front, so no two records give the same bytes; nulls are ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def append_log(leaves: list[str], height: int) -> bytes:
    """The digests of a tree of this height in the order in which its nodes are completed."""
    log, waiting = [], []

    def grow(node: bytes, level: int) -> tuple[bytes, int]:
        left = waiting.pop()[0] if waiting and waiting[-1][1] == level else b""
        log.append(sha256(left + node).hexdigest().encode())
        return log[-1], level + 1

    for leaf in leaves:
        node, level = leaf.encode(), 0
        log.append(node)
        while waiting and waiting[-1][1] == level:
            node, level = grow(node, level)
        waiting.append((node, level))
    node, level = waiting.pop()
    while level < height:
        node, level = grow(node, level)
    return binascii.unhexlify(b"".join(log))


def place(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree with so many leaves holds node ``index`` of ``level``: after all subtrees to its left and its own."""
    before = index << level
    own = np.minimum(1 << level, leaves - before)
    done = sum(before >> k for k in range(leaves.bit_length()))
    return done + sum(-(-own >> k) for k in range(level + 1)) - 1


def height_of(part_leaves: int, tree_leaves: int, size: int) -> int:
    """Levels above the leaves of a part; a part of a larger tree reaches up to its neighbours' roots."""
    return ((size if tree_leaves > size else part_leaves) - 1).bit_length()


def _root(log: Column) -> Column:
    return F.lower(F.hex(F.substring(log, -32, 32)))


def _write_tiers(leaves: DataFrame, folder: str, size: int) -> DataFrame:
    """Write the logs of all trees of ``leaves`` (``tree``, ``index``, ``n`` leaves of the tree, ``leaf``, ``kept``); returns ``tree`` and ``root``."""

    @F.pandas_udf("binary")
    def log_of(digests: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([append_log(list(d), height_of(len(d), int(k), size)) for d, k in zip(digests, n)], dtype=object)

    tier, most = 0, leaves.agg(F.max("n")).first()[0] or 0
    while True:
        nodes = F.sort_array(F.collect_list(F.struct("index", "leaf", "kept")))
        parts = leaves.groupBy("tree", F.floor(F.col("index") / size).alias("part")).agg(F.any_value("n").alias("n"), nodes.alias("nodes"))
        parts.select("tree", "part", "n", F.lit(size).alias("size"), F.col("nodes.kept").alias("kept"), log_of("nodes.leaf", "n").alias("log")).write.parquet(f"{folder}/tier={tier}")
        made = leaves.sparkSession.read.parquet(f"{folder}/tier={tier}")
        if most <= size:
            return made.select("tree", _root(F.col("log")).alias("root"))
        kept = F.lit(None).cast(leaves.schema["kept"].dataType)
        leaves = made.select("tree", F.col("part").alias("index"), F.ceil(F.col("n") / size).alias("n"), _root(F.col("log")).alias("leaf"), kept.alias("kept"))
        tier, most = tier + 1, -(-most // size)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each leaf's ``index`` in its tree and the tree's number of leaves ``n``."""
    placed = running_sums(leaves.withColumn("one", F.lit(1).cast("long")), ["tree", *order], ["one"], descending=False, prefix="upto_")
    trees = placed.groupBy("tree").agg(F.min("upto_one").alias("first"), F.count("*").alias("n"))
    return placed.join(small(trees), "tree").withColumn("index", F.col("upto_one") - F.col("first"))


def write_manifest(records: DataFrame, folder: str, digest: str = "digest", order: str = "doc_id", group: str = "lang", keep: tuple[str, ...] = ("doc_id",), size: int = PART) -> None:
    """Write the manifest of ``records``: in each group the leaves ascend by ``order``, then by digest; nulls come first.

    Groups ascend by their names in UTF-8, those without a name first.
    ``keep`` names columns that the manifest stores with each leaf. Repeated
    rows are leaves of their own. No records give a manifest without a root.
    ``size`` is a power of two.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = records.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("leaf"), F.struct(*keep).alias("kept"))
    roots = _write_tiers(_numbered(leaves, ["order", "leaf"]), f"{folder}/records", size)
    groups = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("kept"), F.col("root").alias("leaf")), ["kept"])
    _write_tiers(groups, f"{folder}/groups", size)


def part_proofs(log: bytes, leaves: int, height: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The leaves of a part, and for each level the siblings to their left and to their right (empty where there is none)."""
    nodes, index = np.frombuffer(binascii.hexlify(log), "S64"), np.arange(leaves)
    lefts, rights = [], []
    for level in range(height):
        node = index >> level
        other = node ^ 1
        there = other < -(-leaves >> level)
        sibling = np.where(there, nodes[place(level, np.where(there, other, node), leaves)], b"")
        lefts.append(np.where(other < node, sibling, b""))
        rights.append(np.where(other < node, b"", sibling))
    return nodes[place(0, index, leaves)], lefts, rights


def _proofs(log: DataFrame, tops: DataFrame) -> DataFrame:
    """Each leaf of the lowest tier: ``kept``, ``leaf``, its ``steps`` up to the root, and ``root`` and ``subroot`` as in ``tops``.

    ``tops`` has one row per ``tree`` with the ``steps`` above it.
    """
    kept = log.schema["kept"].dataType.elementType

    def work(batches):
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("tree", "part", "n", "size", "log", "steps", "root", "subroot"))
            for row, (tree, part, n, size, data, above, root, subroot) in enumerate(zip(*columns)):
                values = batch["kept"][row].values
                many = len(values)
                leaf, lefts, rights = part_proofs(data, many, height_of(many, n, size))
                lefts += [np.full(many, step["left"].encode(), "S64") for step in above]
                rights += [np.full(many, step["right"].encode(), "S64") for step in above]
                sides = [pa.array(np.array(s, "S64").reshape(-1, many).T.ravel(), pa.binary()).cast(pa.string()) for s in (lefts, rights)]
                ends = pa.array(np.arange(many + 1) * len(lefts), pa.int32())
                yield {
                    "tree": [tree] * many,
                    "part": part * size + np.arange(many),
                    "kept": values,
                    "leaf": pa.array(leaf, pa.binary()).cast(pa.string()),
                    "steps": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"])),
                    "root": [root] * many,
                    "subroot": [subroot] * many,
                }

    above = tops.withColumn("part", F.lit(0).cast("long"))
    for tier in range(log.agg(F.max("tier")).first()[0] or 0, -1, -1):
        parts = log.where(F.col("tier") == tier).join(above, ["tree", "part"]).repartition("tree", "part")
        out = StructType.fromDDL(f"tree string, part long, leaf string, steps {STEPS}, root string, subroot string").add("kept", kept)
        above = map_batches(parts, work, out)
        if tier:
            above = above.drop("kept", "leaf")
    return above


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's kept columns, ``leaf``, ``subroot`` (its group's root), ``root``, and ``steps`` from the leaf to the root.

    A step holds the digests that stand ``left`` and ``right`` of the node on
    the way; ``folded_root`` goes up the steps.
    """
    groups, records = spark.read.parquet(f"{folder}/groups"), spark.read.parquet(f"{folder}/records")
    last = groups.agg(F.max("tier")).first()[0]
    top = groups.where(F.col("tier") == last).select("tree", _root(F.col("log")).alias("root"), F.lit(None).cast("string").alias("subroot"), F.array().cast(STEPS).alias("steps"))
    tops = _proofs(groups, top).select(F.col("kept").alias("tree"), "steps", "root", F.col("leaf").alias("subroot"))
    return _proofs(records, stored(tops, "manifest-roots")).select("kept.*", "leaf", "subroot", "root", "steps")


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its steps; it equals the manifest's root only for the record that was written."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
