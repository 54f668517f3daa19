"""A content-addressed web archive: payloads once, record headers apart.

A payload is stored once under its SHA-256 digest.  The WARC header of every
capture is kept as it would stand in the file, with the digest of its payload.
Joining the two gives back each original record byte for byte.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load
from txnrisk.session import fresh_dir, job_dir

REVISIT_FROM_BYTES = 1000


def _header(date: str):
    """The record's WARC header; fields that do not apply are left out, and line breaks in a url are percent-encoded."""
    uuid = F.regexp_replace(F.md5(F.concat_ws("|", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "url", "key")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))  # null if the value is
    return F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(F.col("record_type") == "revisit", line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Refers-To-Page", F.col("refers_to").cast("string")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.col("n_bytes").cast("string")),
        F.lit("\r\n"),
    )


def write_archive(pages: DataFrame, folder: str, captured: dt.datetime | None = None) -> str:
    """Write ``pages(page_id, url, html)`` as an archive in a new folder under ``folder`` and return its path.

    Of the captures with one payload of at least 1000 bytes the one with the
    largest page_id is the response; the others revisit it.  Smaller payloads are
    always responses.  A null html is an empty payload.  Repeated rows, and rows
    without a page_id whose payload no other row has, are responses as well.
    ``captured`` is when the pages were fetched, in UTC; without it the time of writing.
    """
    path = fresh_dir(folder)
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    payloads = pages.select(payload.alias("payload")).withColumn("key", F.sha2("payload", 256))
    payloads.groupBy("key").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")
    captures = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).select(
        "page_id", "url", F.sha2("payload", 256).alias("key"), F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("n_bytes")
    )
    captures.write.parquet(f"{path}/captures")
    captures = pages.sparkSession.read.parquet(f"{path}/captures")
    latest = captures.where(F.col("n_bytes") >= REVISIT_FROM_BYTES).groupBy("key").agg(F.max("page_id").alias("latest"))
    revisits = F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("page_id"))
    records = captures.join(latest, "key", "left").select(
        "*", F.when(revisits, "revisit").otherwise("response").alias("record_type"), F.when(revisits, F.col("latest")).alias("refers_to")
    )
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records.select("page_id", "key", _header(date).alias("header")).write.parquet(f"{path}/headers")
    return path


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``(key, payload)`` with every payload checked against its digest; a damaged one fails the read."""
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("key")
    return stored.select("key", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "key"))).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every capture with its header fields and what its payload holds.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``stated_digest``
    from the header; ``payload_bytes`` and ``payload_digest`` from the stored payload.
    """
    field = lambda name: F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1)
    checked = read_payloads(spark, path).select(
        "key", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    return spark.read.parquet(f"{path}/headers").join(checked, "key").select(
        "page_id", F.nullif(field("WARC-Target-URI"), F.lit("")).alias("url"), "payload_bytes", "payload_digest",
        field("WARC-Type").alias("record_type"), F.nullif(field("WARC-Refers-To-Page"), F.lit("")).cast("long").alias("refers_to"),
        F.replace(field("WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")).alias("stated_digest"),
    )


def original_records(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, record)``: header, payload and closing lines of each capture as one byte string."""
    parts = F.concat(F.col("header").cast("binary"), F.col("payload"), F.lit(b"\r\n\r\n"))
    return spark.read.parquet(f"{path}/headers").join(read_payloads(spark, path), "key").select("page_id", parts.alias("record"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archive back."""
    path = write_archive(load(spark, data_dir, "pages"), job_dir(spark, "corpus", "archive"))
    return read_records(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
