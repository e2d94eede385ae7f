"""A web archive that stores equal payloads once.

Records follow WARC 1.1. The archive is a folder of two tables: ``payloads``
has each distinct payload under its SHA-256 digest, ``headers`` has the exact
header bytes of every record and the digest of its payload. A join gives back
the original records, byte for byte. Every read recomputes the digests, so a
damaged payload fails the read instead of passing for good.

Of equal payloads of at least ``REVISIT_BYTES``, the record with the largest
page_id is the response; the others are revisits that refer to it. A revisit's
block ends after its HTTP headers, as the standard has it, but its payload can
be read all the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.sources.workspace import new_run_dir

REVISIT_BYTES = 1000
RECORD_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
#: Records of one payload that are put together in one task.
RECORDS_PER_TASK = 10_000
#: Tasks among which the pages of one payload are dealt when they learn its response.
SALTS = 8


def _header_bytes(record_date: str) -> Column:
    """WARC and HTTP headers of a record, up to where its payload begins."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("length").cast("string"), F.lit("\r\n\r\n"))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("length"))
    urn = lambda page: F.concat(F.lit(f"<{RECORD_URN}"), page.cast("string"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        # A line break inside an address would end the header line.
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")), F.lit("")),
        line("WARC-Date", F.lit(record_date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", urn(F.col("refers_to"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", block.cast("string")),
        F.lit("\r\n"),
        http,
    ).cast("binary")


def write_archive(pages: DataFrame, path: str, record_date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive columns page_id (unique), url and html in a new folder; null html is an empty payload.

    The pages carry no fetch time, so all records get ``record_date``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    facts = pages.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("length"))
    # Two unlike payloads under one digest would show in their second digest.
    same = F.when(F.min("sha1") == F.max("sha1"), F.max("page_id")).otherwise(F.raise_error(F.lit("unlike payloads have the same digest")).cast("long"))
    parts = (F.count("*") / RECORDS_PER_TASK).cast("int") + 1
    holders = facts.groupBy("digest").agg(same.alias("holder"), parts.alias("parts"))
    refers = F.when((F.col("length") >= REVISIT_BYTES) & (F.col("holder") != F.col("page_id")), F.col("holder"))
    told = holders.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    records = facts.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")).join(told, ["digest", "salt"]).withColumn("refers_to", refers)
    part = F.pmod(F.xxhash64("page_id", F.lit("part")), "parts").cast("int")
    records.select("page_id", "digest", part.alias("part"), _header_bytes(record_date).alias("header")).write.parquet(f"{path}/headers")
    pages.join(holders.select("digest", "parts", F.col("holder").alias("page_id")), "page_id").select("digest", "parts", "payload").write.parquet(f"{path}/payloads")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """page_id, header, payload and record, the bytes of each original WARC record.

    The payload of a revisit is that of the record it refers to; its own record
    doesn't repeat it. A payload with very many records is read once for every
    ``RECORDS_PER_TASK`` of them.
    """
    intact = F.sha2("payload", 256) == F.col("digest")
    payload = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", part.alias("part"), payload.alias("payload"))
    revisit = F.col("header").cast("string").startswith("WARC/1.1\r\nWARC-Type: revisit")
    block = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    records = spark.read.parquet(f"{path}/headers").join(payloads, ["digest", "part"])
    return records.select("page_id", "header", "payload", F.concat("header", block, F.lit(RECORD_END).cast("binary")).alias("record"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What the rebuilt record of every page says: url, type and reference, size and SHA-1 of the payload, and its own size."""
    header = F.col("header").cast("string")
    field = lambda pattern: F.nullif(F.regexp_extract(header, pattern, 1), F.lit(""))
    return read_records(spark, path).select(
        field(rf"\r\nWARC-Record-ID: <{RECORD_URN}(-?\d+)>").cast("long").alias("page_id"),
        field(r"\r\nWARC-Target-URI: ([^\r]*)").alias("url"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        field(rf"\r\nWARC-Refers-To: <{RECORD_URN}(-?\d+)>").cast("long").alias("refers_to"),
        F.octet_length("record").cast("long").alias("record_bytes"),
    )


def archived_pages(spark: SparkSession, data_root: str) -> DataFrame:
    """Archive every page in a new folder of the shared workspace, rebuild all records and tell what they say."""
    path = new_run_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{data_root}/pages.parquet"), path)
    return read_index(spark, path).drop("url")
