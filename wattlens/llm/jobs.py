"""The corpus operators applied to stored tables: functions of ``(spark, data_dir)``.

Vocabularies are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm import archive, compression_classifier, decontamination, jaccard_join, language_model, packing, secret_scan, token_counts, token_files, vector_links
from wattlens.llm.storage import new_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents: ``doc_id``, ``item_id`` and the share of the item's shingles."""
    found = decontamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    return secret_scan.scan_secrets(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens, each with the corpus's mixture of sources."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary(), with_ids=False)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then restore all records and list what they hold."""
    folder = new_folder(spark, "page-archive")
    archive.write_archive(table(spark, data_dir, "pages"), folder)
    return archive.describe_records(archive.restore_records(spark, folder)).drop("url")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is over 2048 tokens."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), vocabulary())


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of token ids in order of ``doc_id``, then list them from the files."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, vocabulary())
    return token_files.read_token_files(spark, folder, with_ids=False).withColumnRenamed("key", "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return compression_classifier.score_quality(docs, compression_classifier.train(docs, table(spark, data_dir, "labels")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.93 or more."""
    return vector_links.vector_links(table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 of their four-word shingles."""
    return jaccard_join.jaccard_groups(table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model of nine tenths of them."""
    docs = table(spark, data_dir, "documents")
    unseen = language_model.unseen("doc_id")
    model = language_model.train(docs.where(~unseen))
    return language_model.score_texts(docs, model).withColumns({"held_out": unseen, "train_tokens": F.lit(model.tokens).cast("long")})
