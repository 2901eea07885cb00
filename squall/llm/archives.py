"""Web archives in which a payload is stored once and its repeats refer to it.

Archives are gzip files of WARC 1.1 records.  Of the pages with one payload
digest, one is written as a response and the rest as revisit records that
name it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.session import fresh_dir
from squall.sources.tables import read_table

LEAST_BYTES = 1000
BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
BATCH_ROWS = 4096
# An archive is read by one task, so its size must not grow with the table.
RECORDS_PER_ARCHIVE = 10_000


def revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The pages (revisit_id, revisit_digest) that repeat another's payload, and that page (refers_to).

    Only sizes and digests are shuffled.  The largest page_id of a digest is
    the original; payloads under ``least_bytes`` are not worth a reference.
    """
    headers = pages.select("page_id", "digest").where(F.octet_length("payload") >= least_bytes)
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return (headers.join(originals, "digest").where("refers_to is not null and not page_id <=> refers_to")
            .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to").distinct())


def record(date: str) -> Column:
    """One WARC record as text, from page_id, url, payload, digest and refers_to; the writer adds the closing line breaks."""
    size = F.octet_length("payload")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    size.cast("string"), F.lit(BREAK * 2))
    repeated = F.col("refers_to").isNotNull()
    block = F.concat(http, F.when(repeated, F.lit("")).otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    return F.concat(F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(repeated, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(repeated, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))),
        F.when(repeated, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
    ), F.lit(BREAK * 2), block)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES, date: datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzip files in a new ``folder``.

    A null html is an empty payload; a null url leaves its header out.  Pages
    without an id are written under an empty one and never referred to.
    """
    date = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    (rows.join(revisits(rows, least_bytes).hint("shuffle_hash"),
               F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest")), "left")
     .select(record(date).alias("value"))
     .write.option("lineSep", BREAK * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, one in memory at a time."""
    while True:
        start = stream.readline()
        if not start:
            return
        if not start.strip():
            continue
        headers = {}
        for line in iter(stream.readline, b"\r\n"):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    page = lambda urn: int(urn[len("<urn:page:") : -1]) if urn != "<urn:page:>" else None
    rows = []
    for batch in batches:
        for content in batch.column("content"):
            for headers, block in parse(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                head, _, payload = block.partition(b"\r\n\r\n")
                size = int(head.rpartition(b"Content-Length: ")[2])
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                if headers["warc-type"] == "response":
                    if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {headers['warc-record-id']}")
                refers = headers.get("warc-refers-to")
                rows.append((page(headers["warc-record-id"]), size, digest, headers["warc-type"],
                             page(refers) if refers else None, headers.get("warc-target-uri")))
                if len(rows) == BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``; payloads are checked against their digests."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
            .select("content").mapInArrow(_rows, RECORD))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as deduplicated archives and read these back."""
    folder = fresh_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder)
