"""Deduplicated WARC archives: equal payloads are stored once and revisited.

Spark's text writer ends each record with the two line ends that the format
asks for, so archives can be written to any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import run_folder

END = "\r\n"
RECORD_FIELDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
ROWS = 1024


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32."""
    digits = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digits, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*fives)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _page(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files below ``folder``.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is a response and the others revisit it; smaller
    payloads are all responses.  A null ``html`` is an empty payload.  Repeated
    rows are all written.  A null ``page_id`` has no record id, and revisits
    a page with the same payload if there is one.  Only headers are shuffled
    by digest; the payloads are dealt out by page.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), payload_digest(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    heads = pages.where(F.col("size") >= least_bytes).select("page_id", "digest").distinct()
    originals = heads.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = heads.join(originals, "digest").where("NOT (page_id <=> original)").select(F.col("page_id").alias("page"), F.col("digest").alias("same"), "original")
    records = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("page")) & (F.col("digest") == F.col("same")), "left")
    revisit = F.col("original").isNotNull()
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _page("page_id")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", _page("original")),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Payload-Length", F.col("size").cast("string")),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # null values are left out
    head = F.concat_ws(END, F.lit("WARC/1.1"), *lines)
    record = F.concat(head, F.lit(END * 2), F.when(revisit, "").otherwise(F.col("html")))
    records.select(record.alias("value")).write.text(folder, compression="gzip", lineSep=END * 2)


def _records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the content of each record."""
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        content = file.read(int(fields["Content-Length"]))
        if file.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record does not end where its length says")
        yield fields, content


def _number(reference: str | None) -> int | None:
    return int(reference.removeprefix("<urn:page:").rstrip(">")) if reference else None


def read_archives(spark: SparkSession, folder: str, contents: bool = True) -> DataFrame:
    """One row per record of the archives below ``folder``, with its ``content`` if asked for.

    Payloads of responses are checked against their digests.  Each file is
    unpacked as a stream, so a task holds its packed bytes and a few records.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["content"]:
                rows = []
                for fields, content in _records(gzip.open(io.BytesIO(packed.as_buffer()))):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(content).digest()).decode() != digest:
                        raise ValueError(f"the payload of {fields.get('WARC-Record-ID')} does not match its digest")
                    row = [_number(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"), int(fields["Payload-Length"]), digest, fields["WARC-Type"], _number(fields.get("WARC-Refers-To"))]
                    rows.append((*row, content) if contents else row)
                    if len(rows) == ROWS:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def _batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)], [*names, "content"][: len(rows[0])])

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_FIELDS + ", content binary" * contents)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to deduplicated archives in the shared folder, and list the records read back."""
    archives = run_folder(spark, "web-archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives, contents=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
