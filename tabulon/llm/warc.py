"""A content-addressed WARC archive of web pages.

The archive is two Parquet tables in one folder. ``payloads`` holds the bytes of
every distinct payload once, under its SHA-256. ``records`` holds the exact
header block of every record with the digest of its payload. Reading joins the
two, and checks each payload against its digest, so the original records come
back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: Payloads below this many bytes are never replaced by a revisit record.
MIN_REVISIT_BYTES = 1000


def _header(name: str, value) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))


def _record_id(page_id, digest) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")),
                    F.lit(":"), digest, F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one WARC record per row of ``pages`` (``page_id, url, html``) to ``path``.

    The payload is the html in UTF-8; a null html is an empty payload, a null
    url an empty target. Of the records with equal payloads of at least
    ``min_revisit_bytes`` the one with the largest ``page_id`` is the response
    and the others revisit it; rows that repeat that ``page_id`` are responses
    too. Smaller payloads are always responses. A page without an id comes after
    all others. Other columns are ignored.

    Payload bytes are shuffled once; equal ones meet already inside each task.
    The header table joins only digests and ids.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    (rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("page_id").alias("owner"))
     .write.parquet(f"{path}/payloads"))
    owners = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "owner")
    facts = rows.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"),
                        F.octet_length("payload").cast("long").alias("bytes"))
    revisit = (F.col("bytes") >= min_revisit_bytes) & F.col("owner").isNotNull() \
        & ~F.col("page_id").eqNullSafe(F.col("owner"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    _header("Content-Length", F.col("bytes").cast("string")), F.lit(CRLF))
    block = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    # A line end inside a url would break the header, so it is percent-encoded.
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("sha1"))),
        F.when(F.col("revisit"), F.concat(
            _header("WARC-Refers-To", _record_id(F.col("owner"), F.col("sha1"))),
            _header("WARC-Profile", F.lit(
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(""),
        _header("WARC-Target-URI", target),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        _header("Content-Length", block.cast("string")), F.lit(CRLF), F.col("http"))
    (facts.join(owners, "digest").withColumn("revisit", revisit).withColumn("http", http)
     .select(header.cast("binary").alias("header"), "digest")
     .write.parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: header fields, header block and payload.

    A payload that does not match its digest raises an error. ``payload`` is the
    full payload, also for revisits. Digest and length are taken from the stored
    bytes once per payload, before the join, so a reader that does not select
    ``payload`` moves no payload bytes.
    """
    stored = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.sha1("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
        .alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    text = F.col("header").cast("string")

    def field(pattern: str) -> Column:
        found = F.regexp_extract(text, pattern, 1)
        return F.when(found != "", found)

    records = spark.read.parquet(f"{path}/records").select(
        "digest", "header",
        field(r"\r\nWARC-Record-ID: <urn:page:(-?\d+):").cast("long").alias("page_id"),
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+):").cast("long").alias("refers_to"),
        field(r"\r\nWARC-Target-URI: ([^\r]*)").alias("url"))
    return records.join(stored, "digest").drop("digest")


def record_bytes() -> Column:
    """The WARC record as it stands in a ``.warc`` file, from a row of ``read_archive``."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("header"), body, F.lit(f"{CRLF}{CRLF}".encode()))
