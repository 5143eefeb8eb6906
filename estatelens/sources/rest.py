"""Paged reads from a REST document gateway, landed page by page.

A gateway serves each collection as numbered pages, each a JSON array of
documents.  :class:`RestPagesSource` is a Spark Python data source that
spreads the pages over tasks (``pages_per_task`` per input partition), so
executors fetch in parallel; each row is one page body, or a part of a long
one.  The body is then shredded with ``from_json`` + ``inline`` and typed like
any other document file.  :func:`land_rest_collections` writes every page as
its own partition (``page=N``) with dynamic partition overwrite and skips
pages already landed, so a stopped run resumes where it left off and no page
is stored twice.

Credentials for basic authentication are passed as options by the caller.
"""

from __future__ import annotations

import base64
import json
import os
import re
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from estatelens.session import run_folder
from estatelens.sources.files import raw_document_schema, typed_documents
from estatelens.sources.schemas import TABLE_SCHEMAS

PAGE_SCHEMA = "collection string, page int, body string"

#: Characters of a page that go into one row, but for the end of the last document.
PART_LENGTH = 1 << 20

#: Folder beside a collection's pages that lists the landed ones; readers skip it.
LANDED = "_landed"


def format_pages(pages: Iterable[int]) -> str:
    """Page numbers as compact ranges: ``1-40,42,50-99``."""
    out, run = [], None
    for p in sorted(set(pages)):
        if run and p == run[1] + 1:
            run[1] = p
        else:
            if run:
                out.append(run)
            run = [p, p]
    if run:
        out.append(run)
    return ",".join(f"{a}-{b}" if a != b else str(a) for a, b in out)


def parse_pages(text: str) -> list[int]:
    """Inverse of :func:`format_pages`."""
    pages = []
    for part in filter(None, text.split(",")):
        lo, _, hi = part.partition("-")
        pages.extend(range(int(lo), int(hi or lo) + 1))
    return pages


class PageRange(InputPartition):
    def __init__(self, pages: list[int]) -> None:
        self.pages = pages


def fetch_page(
    url: str,
    user: str | None = None,
    password: str | None = None,
    timeout: float = 60,
    attempts: int = 3,
    backoff: float = 1.0,
) -> str:
    """GET one page; ``http(s)://`` with optional basic auth, or ``file://``.

    Server errors (5xx) and connection failures are retried ``attempts``
    times with doubling waits; other errors fail at once (and Spark's own
    task retry takes over).
    """
    request = urllib.request.Request(url)
    if user is not None:
        token = base64.b64encode(f"{user}:{password or ''}".encode()).decode("ascii")
        request.add_header("Authorization", f"Basic {token}")
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            if error.code < 500 or attempt == attempts - 1:
                raise
        except urllib.error.URLError:
            if attempt == attempts - 1:
                raise
        time.sleep(backoff * 2**attempt)
    raise RuntimeError("unreachable")


def page_parts(body: str, url: str) -> Iterator[str]:
    """The documents of a page as JSON arrays of about ``PART_LENGTH`` characters, in order.

    Only one document at a time is parsed, so a large page takes little more
    memory than its text.  An error text or a cut-off page fails, at the latest
    after its last part.
    """
    skip_space, decode = re.compile(r"[ \t\n\r]*").match, json.JSONDecoder().raw_decode
    incomplete = ValueError(f"{url} did not return a complete JSON array")
    at = skip_space(body).end()
    if body[at : at + 1] != "[":
        raise incomplete
    first = at = skip_space(body, at + 1).end()
    ended = body[at : at + 1] == "]"
    while not ended:
        try:
            _, at = decode(body, skip_space(body, at).end())
        except ValueError:
            raise incomplete from None
        at = skip_space(body, at).end()
        ended = body[at : at + 1] == "]"
        if not ended and body[at : at + 1] != ",":
            raise incomplete
        if not ended and at - first >= PART_LENGTH:
            yield f"[{body[first:at]}]"
            first = at + 1
        at += not ended
    if skip_space(body, at + 1).end() != len(body):
        raise incomplete
    yield f"[{body[first:at]}]"


class RestPagesReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self.url = options["url"]
        self.collection = options["collection"]
        self.pages = parse_pages(options.get("pages", ""))
        self.per_task = int(options.get("pages_per_task", "4"))
        self.user = options.get("user")
        self.password = options.get("password")

    def partitions(self) -> list[PageRange]:
        step = max(self.per_task, 1)
        return [PageRange(self.pages[i : i + step]) for i in range(0, len(self.pages), step)]

    def read(self, partition: PageRange) -> Iterator[pa.RecordBatch]:
        for page in partition.pages:
            url = self.url.format(collection=self.collection, page=page)
            for part in page_parts(fetch_page(url, self.user, self.password), url):
                # Spark would gather plain rows from all pages of the task before it passes them on.
                columns = [pa.array([self.collection]), pa.array([page], pa.int32()), pa.array([part])]
                yield pa.RecordBatch.from_arrays(columns, ["collection", "page", "body"])


class RestPagesSource(DataSource):
    """``spark.read.format("rest_pages")``: one row per fetched page, more for a long one.

    Options: ``url`` (template with ``{collection}`` and ``{page}``),
    ``collection``, ``pages`` (comma-separated page numbers),
    ``pages_per_task``, and optional ``user`` / ``password``.
    """

    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema: T.StructType) -> RestPagesReader:
        return RestPagesReader(self.options)


def read_rest_pages(
    spark: SparkSession,
    url: str,
    collection: str,
    pages: Iterable[int],
    user: str | None = None,
    password: str | None = None,
    pages_per_task: int = 4,
) -> DataFrame:
    """Fetch the given pages of a collection in parallel: (collection, page, body).

    A long page comes in several rows, each a JSON array of successive documents.
    """
    spark.dataSource.register(RestPagesSource)
    reader = spark.read.format(RestPagesSource.name()).options(
        url=url,
        collection=collection,
        pages=format_pages(pages),
        pages_per_task=str(pages_per_task),
    )
    if user is not None:
        reader = reader.options(user=user, password=password or "")
    return reader.load()


def shred_pages(pages: DataFrame, name: str) -> DataFrame:
    """Typed documents of collection ``name`` from page bodies, plus ``page``.

    A body that is not a JSON array of documents yields no rows.
    """
    docs_type = T.ArrayType(raw_document_schema(name))
    rows = pages.select(
        F.col("page").alias("_page"), F.inline(F.from_json("body", docs_type))
    )
    return typed_documents(rows, name, keep=["_page"]).withColumnRenamed("_page", "page")


def landed_pages(spark: SparkSession, path: str) -> set[int]:
    """Page numbers already landed below ``path``, empty pages included."""
    try:
        ranges = spark.read.schema("pages string").json(os.path.join(path, LANDED)).distinct().collect()
    except AnalysisException:
        return set()
    return {page for row in ranges for page in parse_pages(row.pages)}


def land_rest_collections(
    spark: SparkSession,
    url: str,
    pages: "Mapping[str, int]",
    out_dir: str | None = None,
    user: str | None = None,
    password: str | None = None,
    pages_per_task: int = 4,
    pages_per_commit: int = 1024,
) -> DataFrame:
    """Fetch collections page by page and land each page once.

    ``pages`` gives the number of pages of each collection (numbered from 1);
    ``url`` is a template with ``{collection}`` and ``{page}``.  Pages already
    present below ``out_dir/<collection>`` are skipped, so rerunning after a
    stop fetches only what is missing.  ``pages_per_commit`` pages are landed at
    a time; if one of them fails, the earlier ones stay landed.  Returns (table_name, pages_fetched,
    rows_written), the last counted over the whole landed table.
    """
    out_dir = out_dir or run_folder(spark, "rest_collections")
    summary = []
    for collection, n_pages in pages.items():
        target = os.path.join(out_dir, collection)
        done = landed_pages(spark, target)
        todo = [p for p in range(1, n_pages + 1) if p not in done]
        for first in range(0, len(todo), pages_per_commit):
            some = todo[first : first + pages_per_commit]
            bodies = read_rest_pages(spark, url, collection, some, user, password, pages_per_task)
            docs = shred_pages(bodies, collection)
            (
                docs.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("page")
                .parquet(target)
            )
            landed = spark.createDataFrame([(format_pages(some),)], "pages string")
            landed.write.mode("append").json(os.path.join(target, LANDED))
        schema = T.StructType([*TABLE_SCHEMAS[collection].fields, T.StructField("page", T.IntegerType())])
        rows = spark.read.schema(schema).parquet(target).count() if n_pages else 0
        summary.append((collection, len(todo), rows))
    return spark.createDataFrame(
        summary, "table_name string, pages_fetched int, rows_written bigint"
    )
