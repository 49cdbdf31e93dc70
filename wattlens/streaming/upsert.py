"""Keyed "latest wins" merges into partitioned Parquet tables.

The rule (per key keep the row with the greatest ordering tuple) is
associative and commutative, so merging batches in any split, or merging the
same batch twice, gives the same table as one merge of everything. A merge
reads only the target partitions the batch touches (their values are literals
in the filter, so other files aren't opened), writes the merged partitions to a
hidden staging folder inside the target (same file system, so renames work),
then swaps exactly those partition folders into the target; replaced folders
are moved aside, never deleted. A merge that was stopped while swapping is
completed before the next one reads the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.sources.sinks import _jvm_fs, append_note, latest_note, path_exists

# Meter buckets per time period. Size it so one (period, bucket) partition
# holds roughly a gigabyte: the default suits a few hundred gigabytes; a
# 100 TB table wants thousands.
DEFAULT_BUCKETS = 8


def time_period(ts: Column) -> Column:
    """The calendar month of ``ts`` (its first day), the time part of a partition.

    Readings arrive at most weeks late, so a batch touches one or two months of
    each bucket it contains.
    """
    return F.trunc(F.to_date(ts), "month")


def meter_bucket(meter: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """A stable bucket of the meter id, to split a day's partition across writers."""
    return F.pmod(F.xxhash64(meter), F.lit(buckets)).cast("int")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key the row with the greatest ``order`` tuple.

    Few keys repeat within a batch, so a hash aggregate would hold nearly every
    row of an input split in memory. Rows are shuffled by key and sorted
    instead, which can spill; the size of a task follows from the shuffle, not
    from the stored files.
    """
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    ranked = df.repartition(*keys).withColumn("_rank", F.row_number().over(newest))
    return ranked.where("_rank = 1").drop("_rank")


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def upsert_latest(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partitions: Sequence[str],
) -> None:
    """Merge ``batch`` into the table at ``target`` keeping, per key, the latest row by ``order``.

    ``partitions`` are columns of ``batch`` derived from the key (for example
    day and meter bucket), so a key never moves between partitions.
    """
    columns = batch.columns
    finish_swaps(spark, target)
    merged = batch
    if table_exists(spark, target):
        current = spark.read.schema(batch.schema).parquet(target).select(*columns)
        merged = touched_rows(current, batch, partitions).unionByName(batch)
    write_partitions(latest_by_key(merged, keys, order).select(*columns), target, partitions)


def touched_rows(stored: DataFrame, batch: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """The rows of ``stored`` in the partitions that ``batch`` has rows for.

    The values (a few periods and buckets for each batch) become literals, so
    only the folders of these partitions are read.
    """
    touched = batch.select(*partitions).distinct().collect()
    for name in partitions:
        stored = stored.where(F.col(name).isin(sorted({row[name] for row in touched})))
    kept = batch.sparkSession.createDataFrame(touched, batch.select(*partitions).schema)
    return stored.join(F.broadcast(kept), list(partitions), "left_semi")


def write_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partitions``, one writer per partition value.

    The rebalance hint groups rows by partition value so each folder gets few
    files, and lets adaptive execution split a partition value that is very
    large instead of leaving it to one task. The rows go to a staging folder
    first and then replace exactly the partitions they cover (see
    ``swap_partitions``), also when the table is new.
    """
    spark = df.sparkSession
    writer = df.hint("rebalance", *partitions).write.mode("errorifexists").partitionBy(*partitions)
    staging = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    writer.parquet(staging)
    swap_partitions(spark, staging, path)


def finish_swaps(spark: SparkSession, target: str) -> int:
    """Complete swaps that were stopped: move in what completely written staging folders still hold."""
    jvm, fs, root = _jvm_fs(spark, f"{target.rstrip('/')}/_staging")
    if not fs.exists(root):
        return 0
    written = [str(s.getPath()) for s in fs.listStatus(root) if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return sum(swap_partitions(spark, folder, target) for folder in written)


def swap_partitions(spark: SparkSession, staging: str, target: str) -> int:
    """Move every partition folder of ``staging`` into ``target``, replacing the same partition.

    A replaced partition folder is renamed into ``target/_retired/<id>/``
    (hidden from readers by its leading underscore), so no data is deleted.
    Returns the number of partitions moved; it is bounded by the partitions a
    batch touches.
    """
    jvm, fs, root = _jvm_fs(spark, staging)
    retired_root = f"{target.rstrip('/')}/_retired/{uuid.uuid4().hex}"
    moved = 0

    def leaves(folder, rel):
        subdirs = [s for s in fs.listStatus(folder) if s.isDirectory() and "=" in str(s.getPath().getName())]
        if not subdirs:
            if any(s.isFile() and not str(s.getPath().getName()).startswith(("_", ".")) for s in fs.listStatus(folder)):
                yield folder, rel  # an emptied folder was moved in before
            return
        for sub in subdirs:
            name = str(sub.getPath().getName())
            yield from leaves(sub.getPath(), f"{rel}/{name}" if rel else name)

    for folder, rel in list(leaves(root, "")):
        if not rel:
            continue
        dest = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{rel}")
        if fs.exists(dest):
            aside = jvm.org.apache.hadoop.fs.Path(f"{retired_root}/{rel}")
            fs.mkdirs(aside.getParent())
            if not fs.rename(dest, aside):
                raise OSError(f"could not move partition {rel} aside")
        else:
            fs.mkdirs(dest.getParent())
        if not fs.rename(folder, dest):
            raise OSError(f"could not move partition {rel} into {target}")
        moved += 1
    return moved


def read_progress(spark: SparkSession, target: str) -> dict:
    """The newest progress note kept beside a merged table (empty when none)."""
    text = latest_note(spark, f"{target.rstrip('/')}._progress")
    return json.loads(text) if text else {}


def write_progress(spark: SparkSession, target: str, note: dict) -> None:
    """Record progress beside ``target`` (notes are appended, the newest counts)."""
    append_note(spark, f"{target.rstrip('/')}._progress", json.dumps(note, default=str))
