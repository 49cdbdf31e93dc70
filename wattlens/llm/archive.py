"""A content-addressed web archive: each payload is stored once, record headers apart from it.

``payloads`` holds the bytes by SHA-256 digest. ``records`` holds each page's
exact WARC header block and the digest. Joining them on the digest gives the
original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.storage import shuffles_removed


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks inside a value are written as in addresses."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = 100, page: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one WARC record for each row of ``pages``; ``page`` is a whole number.

    Of records with equal payloads of at least ``revisit_from`` bytes, the one
    with the smallest page is a response and the others revisit it; smaller
    payloads are always responses. Null html is an empty payload. Rows that
    repeat the smallest page and its payload are responses too, as is a
    payload that only pages without an id have. A null address gives no
    address line.
    """
    named = pages.select(F.col(page).alias("page"), F.col(url).alias("url"), F.encode(F.coalesce(F.col(html), F.lit("")), "utf-8").alias("payload"))
    keyed = named.withColumn("digest", F.sha2("payload", 256))
    # Copies are joined before the shuffle, so a page that a third of the rows repeat travels once for each task.
    unique = keyed.groupBy("digest").agg(F.min("page").alias("first_page"), F.any_value("payload").alias("payload"))
    with shuffles_removed(pages.sparkSession):
        unique.write.parquet(f"{folder}/payloads")
    first = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "first_page")
    records = keyed.select("page", "url", "digest", F.octet_length("payload").alias("size"), (F.octet_length("payload") >= revisit_from).alias("shared")).join(first, "digest")
    revisits = F.col("shared") & F.coalesce(F.col("page") != F.col("first_page"), F.col("first_page").isNotNull())
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisits, _record_id(F.col("first_page")))),
        _line("WARC-Profile", F.when(revisits, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisits, 0).otherwise(F.col("size"))),
        F.lit("\r\n"),
    )
    with shuffles_removed(pages.sparkSession):
        records.select("digest", F.encode(header, "utf-8").alias("header")).write.parquet(f"{folder}/records")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records as WARC bytes (``record``) with the ``payload`` each stands for, also where the record only revisits it."""
    joined = spark.read.parquet(f"{folder}/records").join(spark.read.parquet(f"{folder}/payloads").select("digest", "payload"), "digest")
    revisit = F.contains("header", F.lit(b"\r\nWARC-Type: revisit\r\n"))
    return joined.select(F.concat("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r\n")).alias("record"), "payload")


def _field(name: str, pattern: str = "(.*?)") -> Column:
    found = F.regexp_extract("header", f"\\r\\n{name}: {pattern}\\r\\n", 1)
    return F.when(found != "", found)


def describe_records(records: DataFrame) -> DataFrame:
    """Per restored record: ``page_id``, ``record_type``, ``refers_to``, ``url``, and its payload's digest and size.

    Digest and size are taken from the payload itself; one that differs from
    what the record's header says is an error.
    """
    header = F.concat(F.substring_index(F.decode("record", "utf-8"), "\r\n\r\n", 1), F.lit("\r\n"))
    found = records.select(header.alias("header"), F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
    return found.select(
        _field("WARC-Record-ID", "<urn:page:(-?\\d+)>").cast("long").alias("page_id"),
        "payload_bytes",
        F.when(_field("WARC-Payload-Digest", "sha256:(.*?)") == F.col("digest"), F.col("digest")).otherwise(damaged).alias("payload_digest"),
        _field("WARC-Type").alias("record_type"),
        _field("WARC-Refers-To", "<urn:page:(-?\\d+)>").cast("long").alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
    )
