"""From crawled documents to training sequences, in five steps.

Low-quality texts go, one document of each group of near copies stays,
documents that hold benchmark items go, secrets are masked, and what is left
is packed into sequences of 2048 tokens. Each step's table is written to the
shared folder before the next one reads it.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm import compression_classifier, decontamination, jaccard_join, packing, secret_scan
from wattlens.llm.jobs import table, vocabulary
from wattlens.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that resemble those labelled as bad."""
    return compression_classifier.accepted(docs, compression_classifier.train(docs, table(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that share 80 of 100 five-word shingles, directly or through others."""
    return jaccard_join.one_of_each(docs, percent=80, width=5)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; ``n_chars`` follows."""
    kind = docs.schema["n_chars"].dataType
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences that keep the mixture of sources."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the stored ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), f"corpus-{name}")
    return docs
