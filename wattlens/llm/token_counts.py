"""Exact token counts of documents, to plan training runs and find texts over a model's limit."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.pair_merges import PairMerges
from wattlens.llm.storage import map_batches, slices
from wattlens.llm.subwords import Subwords


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    The distinct words of a batch are held as one ragged array of symbols and
    merged together, lowest rank first (``pair_merges``). ``vocabulary`` is
    the path of a tokenizer's JSON file, readable on every machine. Null and
    empty texts have 0 tokens; repeated rows are counted one by one.
    """

    def work(batches):
        subwords = Subwords(vocabulary, PairMerges(vocabulary))
        for batch in slices(batches):
            yield {"key": batch["key"], "n_bytes": pc.fill_null(pc.binary_length(batch["text"]), 0), "n_tokens": subwords.counts(batch["text"])}

    kind = docs.schema[key].dataType.simpleString()
    counted = map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), work, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
