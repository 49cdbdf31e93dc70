"""Training sequences of fixed length that keep a mixture of sources throughout.

Each source is a queue of tokens. In every round a queue sends its target
share of one sequence, so a document that is longer than this share goes on in
the next rounds and never fills sequences alone. The rounds follow one another
without a gap and are cut into sequences, so only the last sequence has
padding. The round of any token is known in closed form from its place in the
queue, so rounds need no loop and a long queue is spread over all tasks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.pair_merges import PairMerges
from wattlens.llm.storage import map_batches, slices, stored
from wattlens.llm.subwords import Subwords
from wattlens.operators.running import running_sums


def encoded(docs: DataFrame, vocabulary: str, end_id: int, key: str, text: str, source: str) -> DataFrame:
    """Each document once tokenized: ``row`` (unique), ``key``, ``source``, ``n`` and its ids as bytes."""

    def work(batches):
        subwords, row = Subwords(vocabulary, PairMerges(vocabulary)), TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            ids, size = subwords.batch(batch["text"])
            ids, size = np.insert(ids, np.cumsum(size), end_id), size + 1
            wide = 2 if len(ids) == 0 or ids.max() < 65536 else 4
            bounds = pa.array(np.concatenate(([0], np.cumsum(size) * wide)), pa.int32())
            data = pa.Array.from_buffers(pa.binary(), len(size), [None, bounds.buffers()[1], pa.py_buffer(ids.astype(f"<u{wide}").tobytes())])
            yield {"row": np.arange(row, row + len(size)), "key": batch["key"], "source": batch["source"], "n": size, "wide": np.full(len(size), wide), "ids": data}
            row += len(size)

    kind = docs.schema[key].dataType.simpleString()
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
    return stored(map_batches(named, work, f"row long, key {kind}, source string, n long, wide int, ids binary"), "packing-tokens")


def served(tokens: DataFrame, window: int, shares: dict[str, float] | None, least: int) -> DataFrame:
    """``row`` and its ``pieces`` (``start``, ``n``, ``upto``): the tokens of all pieces up to this one, in the order in which the queues send them."""
    queued = running_sums(tokens.select("row", "source", "n"), ["source", "row"], ["n"], descending=False, prefix="queue_")
    totals = tokens.groupBy("source").agg(F.sum("n").alias("tokens"))
    before = running_sums(totals, "source", ["tokens"], descending=False, prefix="upto_")
    share = F.col("tokens")
    if shares is not None:
        given = tokens.sparkSession.createDataFrame([(str(k), float(v)) for k, v in shares.items() if v > 0] or [("", 1.0)], "source string, share double")
        before = before.join(F.broadcast(given), "source", "left")
        share = F.coalesce("share", F.lit(min(shares.values(), default=1.0) or 1e-6))
    whole = before.agg(F.sum(share)).first()[0] or 1
    queues = before.select("source", "tokens", (F.col("upto_tokens") - F.col("tokens")).alias("first"), (share / F.lit(float(whole)) * window).alias("quantum"))
    # A rare source sends even runs of up to ``least`` tokens every few rounds; its name sets when, so rare sources don't come all at once.
    rare = F.col("quantum") < least
    queues = queues.withColumn("run", F.when(rare, F.col("tokens") / F.ceil(F.col("tokens") / least)).otherwise(F.col("quantum")))
    queues = queues.withColumn("shift", F.when(rare, F.crc32(F.col("source").cast("binary")) / 2.0**32).otherwise(0.0))

    begin = F.col("queue_n") - F.col("n") - F.col("first")
    placed = queued.join(queues, "source").withColumn("begin", begin)
    placed = placed.withColumns({"low": F.floor(F.col("begin") / F.col("run")), "high": F.floor((F.col("begin") + F.col("n") - 1) / F.col("run"))})
    cut = placed.withColumn("at", F.explode(F.sequence("low", "high")))

    def start(at):
        """Tokens of the document before the run ``at``."""
        inside = F.least(F.greatest(F.ceil(at * F.col("run")) - F.col("begin"), F.lit(0)), F.col("n"))
        return F.when(at <= F.col("low"), 0).when(at > F.col("high"), F.col("n")).otherwise(inside)

    turn = F.when(rare, F.floor((F.col("at") + F.col("shift")) * F.col("run") / F.col("quantum"))).otherwise(F.col("at"))
    pieces = cut.select("row", "source", turn.alias("round"), start(F.col("at")).alias("start"), (start(F.col("at") + 1) - start(F.col("at"))).alias("n")).where("n > 0")
    sent = running_sums(pieces, ["round", "source", "row", "start"], ["n"], descending=False, prefix="upto_")
    return sent.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "n", F.col("upto_n").alias("upto")))).alias("pieces"))


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    length: int = 2048,
    end_id: int = 1,
    shares: dict[str, float] | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    with_ids: bool = True,
    least: int = 32,
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Columns: the key, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    (place in the sequence) and the piece's ``ids``. ``shares`` gives each
    source's target share of every window; without it the sources keep their
    shares of the corpus and all queues end in the same round. A source whose
    share of a window is under ``least`` tokens comes in every few windows
    with up to ``least`` tokens, not in each with a word or two. When a queue
    runs out, the others fill its place. Null texts and null sources are
    empty strings; repeated rows are packed one by one.
    """
    tokens = encoded(docs, vocabulary, end_id, key, text, source)
    placed = tokens.drop("source").join(served(tokens, length, shares, least), "row").drop("row")

    def work(batches):
        for batch in slices(batches, "ids"):
            rows, whole = [], [np.zeros(0, "<u4")]
            for key_, n, wide, data, pieces in zip(*(batch[c].to_pylist() for c in ("key", "n", "wide", "ids", "pieces"))):
                ids, joined = np.frombuffer(data, f"<u{wide}").astype("<u4"), []
                for piece in pieces:
                    begin = piece["upto"] - piece["n"]
                    if joined and joined[-1][2] == begin:  # the queue was served twice in a row
                        joined[-1][1:] = piece["start"] + piece["n"], piece["upto"]
                    else:
                        joined.append([piece["start"], piece["start"] + piece["n"], piece["upto"]])
                for start, end, upto in joined:
                    begin = upto - (end - start)
                    cuts = [start, *range(start + length - begin % length, end, length), end]
                    rows += [(key_, a, b - a, zlib.crc32(ids[a:b]), n, begin // length + i, (begin + a - start) % length) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                whole.append(ids)
            out = dict(zip(("key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"), zip(*rows)))
            if with_ids:
                bounds = np.cumsum([0, *out["length"]])
                out["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(whole).view(np.int32)))
            yield out

    kind = docs.schema[key].dataType.simpleString()
    made = map_batches(placed, work, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids)
    return made.withColumnRenamed("key", key)
