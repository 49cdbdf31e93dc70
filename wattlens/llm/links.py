"""Groups of things that are linked directly or through others, and helpers for joins in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.storage import small, stored
from wattlens.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``: whole numbers).

    Each round hangs the neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones, so chains shorten by a constant
    factor and no node's neighbours are gathered in one place.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = smaller.unionByName(least.withColumnRenamed("low", "b")).distinct().checkpoint()


def in_blocks(rows: DataFrame, keys: list[str], by: str, most: int = 1000) -> DataFrame:
    """``rows`` dealt out so that all pairs of a group meet, with at most about two times ``most`` rows in one place.

    A larger group is cut into blocks by ``by`` and each pair of blocks is a
    group of its own: ``low`` and ``high`` name it, ``side`` is the row's own
    block. Rows come sorted for ``sorted_groups`` with these keys.
    """
    large = rows.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > most)
    large = stored(large.select(*keys, F.ceil(F.col("n") / most).cast("int").alias("blocks")), "large-groups")
    many = F.coalesce("blocks", F.lit(1))
    cut = rows.join(small(large), keys, "left").withColumn("side", F.pmod(F.col(by), many).cast("int"))
    dealt = cut.withColumn("other", F.explode(F.sequence(F.lit(0), many - 1)))
    dealt = dealt.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other", "blocks")
    return dealt.repartition(*keys, "low", "high").sortWithinPartitions(*keys, "low", "high")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Groups of at least two rows with equal ``keys`` (whole numbers) from rows sorted by them; one group is held at a time."""
    held = None
    for batch in batches:
        rows = {name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names}
        if held is not None:
            rows = {name: np.concatenate((held[name], rows[name])) for name in rows}
        changes = np.zeros(max(0, len(rows[keys[0]]) - 1), bool)
        for k in keys:
            changes |= rows[k][1:] != rows[k][:-1]
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                yield {name: column[a:b] for name, column in rows.items()}
        held = {name: column[bounds[-1] :] for name, column in rows.items()}
    if held is not None and len(held[keys[0]]) > 1:
        yield held
