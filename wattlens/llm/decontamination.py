"""Test items that stand inside training documents, however long the documents are.

A document that contains an item shares almost none of its own word shingles
with it, so sketches of whole documents can't find it. Here only the items are
sketched: an item keeps the smallest hashes of its shingles (a MinHash
signature), one more than it may lack at the wanted containment. At least one
of them is then in every document that contains the item. Items of each size
have a signature length of their own. What the lookup finds is verified by the
exact shingles. All steps are column expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.llm.storage import small, stored

SPACE = r"[\x20\x09-\x0D]+"


def words(text: str) -> Column:
    """The lower-case words of a text column, as ``words``; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE), lambda w: w != "").alias("words")


def shingle_hashes(texts: DataFrame, keep: str, width: int) -> DataFrame:
    """``keep`` and ``shingle``, the hash of each run of ``width`` words; a shorter text is one run."""
    hashed = texts.select(keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    runs = hashed.select(keep, *[F.slice(F.col("hashes"), i + 1, F.greatest(F.size("hashes") - (width - 1), F.lit(1))).alias(f"w{i}") for i in range(width)])
    return runs.select(keep, F.inline(F.arrays_zip(*[f"w{i}" for i in range(width)]))).select(keep, F.xxhash64(*[f"w{i}" for i in range(width)]).alias("shingle"))


def _shingles(width: int) -> Column:
    """The distinct runs of words as strings."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1)))
    return F.when(F.size("words") > 0, F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice("words", i, width), " ")))).otherwise(F.array().cast("array<string>"))


def _contained(texts: DataFrame, tests: DataFrame, percent: int, width: int) -> DataFrame:
    """``doc``, ``item`` and ``containment`` for items of at least ``width`` words."""
    hashes = shingle_hashes(tests, "item_text", width).distinct()
    spread = hashes.groupBy("item_text").agg(F.sort_array(F.collect_set("shingle")).alias("all"))
    lacking = F.floor(F.size("all") * (100 - percent) / 100).cast("int")
    signatures = stored(spread.select(F.explode(F.slice("all", 1, lacking + 1)).alias("shingle"), "item_text").distinct(), "test-signatures")
    found = shingle_hashes(texts, "digest", width).join(small(signatures), "shingle").select("digest", "item_text").distinct()
    found = stored(found, "test-candidates")
    pairs = texts.join(small(found), "digest").join(small(tests.select("item", "item_text", "shingles")), "item_text")
    shared = F.size(F.array_intersect(_shingles(width), "shingles"))
    exact = pairs.select("doc", "item", F.size("shingles").alias("size"), shared.alias("shared")).where(F.col("shared") * 100 >= F.col("size") * percent)
    return exact.select("doc", "item", (F.col("shared") / F.col("size")).alias("containment"))


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80, width: int = 5, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows ``doc``, ``item``, ``containment`` for documents that hold at least ``percent`` of an item's distinct shingles.

    Case and white space don't count. An item of fewer than ``width`` words is
    one shingle, looked up among the documents' runs of its own length. Null and
    empty texts hold nothing and are found nowhere. Rows that repeat a text
    are all reported; a repeated row of ``docs`` or ``items`` gives one result
    row, and documents or items without a key are reported with a null.
    """
    tests = items.select(F.col(item).alias("item"), F.xxhash64(item_text).alias("item_text"), words(item_text)).where(F.size("words") > 0)
    tests = stored(tests.select("item", "item_text", "words", _shingles(width).alias("shingles")), "test-items")
    # Equal texts have equal results, so texts are named by their digest and keys may repeat or be null.
    texts = docs.select(F.col(key).alias("doc"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("digest"), words(text))
    run = F.least(F.size("words"), F.lit(width))
    runs = [r.run for r in tests.select(run.alias("run")).distinct().collect()] or [width]  # at most ``width`` numbers
    found = reduce(DataFrame.unionByName, [_contained(texts, tests.where(run == n), percent, n) for n in sorted(runs)])
    return found.groupBy("doc", "item").agg(F.max("containment").alias("containment"))


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that contain none of ``items``; columns as they were."""
    digest = F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    found = contained_items(docs.select(digest.alias("digest"), F.col(text).alias("text")), items, key="digest", **options)
    hit = stored(found.select(F.col("doc").alias("_hit")).distinct(), "contaminated")
    return docs.join(small(hit), digest == F.col("_hit"), "left_anti")
