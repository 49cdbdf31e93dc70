"""Tables and files that one job hands from step to step, in the folder all machines share."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattlens.session import checkpoint_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a folder that no other run uses, below ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes a write's shuffle files as soon as the table is complete."""
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again: later steps neither compute it anew nor lose it with an executor."""
    folder = new_folder(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address such as ``file:/data``, ``hdfs://...`` or ``s3://...``."""
    if re.match(r"(file:)?/", address):
        return fs.LocalFileSystem(), "/" + re.sub(r"^(file:)?/+", "", address)
    return fs.FileSystem.from_uri(address)


def put_file(address: str, data: bytes) -> None:
    """Write a whole file so that readers see all of it or nothing; a repeated task replaces it by the same bytes."""
    system, path = locate(address)
    system.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(part, compression=None) as out:
        out.write(data)
    system.move(part, path)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, so a task's memory is bounded; a longer text stands alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype("int64")
        begin, total = 0, 0
        for i, n in enumerate(size.tolist()):
            if total + n > most and i > begin:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += n
        if begin < len(size):
            yield batch.slice(begin)


def small(df: DataFrame, most: int = 200_000) -> DataFrame:
    """Marks a stored table of few short rows for broadcasting, after counting it; a larger one is left to be shuffled."""
    return F.broadcast(df) if df.count() <= most else df


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for functions that yield dicts of columns, in the order of ``schema``."""
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(kind)

    def run(batches):
        for columns in work(batches):
            made = [columns[f.name] for f in arrow]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(made, arrow)], schema=arrow)
        pa.default_memory_pool().release_unused()  # Spark keeps the process for later tasks

    return df.mapInArrow(run, kind)
