"""Documents as compressed files of token ids, in order of their keys, read back in parallel.

A file begins with its table of frequencies. Each block holds whole documents:
keys, lengths and coded ids. The index beside the files keeps a checkpoint for
each block (file, position, size, ids before it), so any block can be read on
its own.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.pair_merges import PairMerges
from wattlens.llm.range_coder import Frequencies
from wattlens.llm.storage import locate, map_batches, put_file, slices, stored
from wattlens.llm.subwords import Subwords
from wattlens.operators.running import running_sums

HEAD = "<8sII"
MAGIC = b"TOKENIDS"
BLOCK = "file string, part long, number long, position long, size long, n_docs long, n_ids long"


def packed(keys: pa.Array, lengths: np.ndarray, ids: np.ndarray, block_ids: int) -> tuple[bytes, list[tuple[int, int, int, int]]]:
    """A file's bytes, and position, size, documents and ids of each block."""
    table = Frequencies.of(ids)
    out = [struct.pack(HEAD, MAGIC, table.bits, len(table.ids)), table.ids.astype("<u4").tobytes(), table.share.astype("<u4").tobytes()]
    at, blocks = sum(map(len, out)), []
    ends = np.cumsum(lengths)
    group = (ends - lengths) // block_ids
    known, values = keys.is_valid().to_numpy(zero_copy_only=False), keys.fill_null(0).to_numpy()
    for rows in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(group)) + 1):
        first, last = rows[0], rows[-1] + 1
        coded = table.encode(ids[ends[first] - lengths[first] : ends[last - 1]])
        block = values[first:last].astype("<i8").tobytes() + known[first:last].tobytes() + lengths[first:last].astype("<u8").tobytes() + coded
        out.append(block)
        blocks.append((at, len(block), last - first, int(ends[last - 1] - ends[first] + lengths[first])))
        at += len(block)
    return b"".join(out), blocks


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int | None = 1, file_ids: int = 8 << 20, block_ids: int = 1 << 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token ids of all rows, ordered by ``key`` (a whole number; nulls first), and return the index.

    Every document ends with ``end_id`` unless that is None. Null and empty
    texts have only the end id; rows that repeat a key follow one another. A
    repeated task writes the same files again.
    """
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")

    def work(batches):
        subwords, part, number = Subwords(vocabulary, PairMerges(vocabulary)), TaskContext.get().partitionId(), 0
        keys, lengths, ids, held = [], [], [], 0

        def flush():
            data, blocks = packed(pa.concat_arrays(keys), np.concatenate(lengths), np.concatenate(ids), block_ids)
            file = f"{folder}/part-{part:06}-{number:06}.ids"
            put_file(file, data)
            position, size, n_docs, n_ids = map(list, zip(*blocks))
            many = len(blocks)
            return {"file": [file] * many, "part": [part] * many, "number": [number] * many, "position": position, "size": size, "n_docs": n_docs, "n_ids": n_ids}

        for batch in slices(batches):
            found, size = subwords.batch(batch["text"])
            if end_id is not None:
                found = np.insert(found, np.cumsum(size), end_id)
                size = size + 1
            keys.append(batch["key"])
            lengths.append(size)
            ids.append(found)
            held += len(found)
            if held >= file_ids:
                yield flush()
                keys, lengths, ids, held = [], [], [], 0
                number += 1
        if held:
            yield flush()

    made = stored(map_batches(ordered, work, BLOCK), "token-file-blocks")
    index = running_sums(made, ["part", "number", "position"], ["n_ids"], descending=False, prefix="upto_")
    index.select("file", "position", "size", "n_docs", "n_ids", (F.col("upto_n_ids") - F.col("n_ids")).alias("start")).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Per document: ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and its ``ids``.

    Every block is decoded on its own and held against its checksum.
    """

    def work(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, path = locate(row["file"])
                with system.open_input_file(path) as file:
                    magic, bits, many = struct.unpack(HEAD, file.read(struct.calcsize(HEAD)))
                    if magic != MAGIC:
                        raise ValueError(f"{row['file']} isn't a file of token ids")
                    table = np.frombuffer(file.read(8 * many), "<u4")
                    file.seek(row["position"])
                    block = file.read(row["size"])
                n = row["n_docs"]
                keys, known = np.frombuffer(block, "<i8", n), np.frombuffer(block, np.bool_, n, 8 * n)
                lengths = np.frombuffer(block, "<u8", n, 9 * n).astype(np.int64)
                ids = Frequencies(table[:many], table[many:], bits).decode(block[17 * n :], row["n_ids"]).astype("<u4")
                ends = np.cumsum(lengths)
                data = memoryview(ids).cast("B")
                yield {
                    "key": pa.array(keys, mask=~known),
                    "start": row["start"] + ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(data[4 * (b - k) : 4 * b]) for b, k in zip(ends.tolist(), lengths.tolist())],
                } | ({"ids": pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids, pa.int64()))} if with_ids else {})

    blocks = spark.read.parquet(f"{folder}/index")
    spread = blocks.repartition(max(1, min(blocks.count(), 100_000)), "file", "position")
    return map_batches(spread, work, "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
