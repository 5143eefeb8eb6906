"""JDBC range reads and REST authentication, checked without a server.

No database or HTTP server is started: the Spark JDBC reader and urllib's
opener are replaced by recorders, so the tests see exactly what would be
sent.
"""

from __future__ import annotations

import base64

from estatelens.sources import jdbc, rest
from estatelens.sources.schemas import TABLE_SCHEMAS


class RecordingReader:
    def __init__(self, spark, calls):
        self.spark, self.calls = spark, calls

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
             properties=None):
        self.calls.append((table, column, lowerBound, upperBound, numPartitions, dict(properties or {})))
        if table.startswith("(SELECT MIN"):
            return self.spark.createDataFrame([(3, 41)], "lo bigint, hi bigint")
        rows = [(i, f"City {i}", None, None) for i in range(3, 42)]
        return self.spark.createDataFrame(rows, "ID bigint, CITY_NAME string, STATE string, ZIP_CODE string")


def test_jdbc_reads_in_key_ranges(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(type(spark), "read", property(lambda s: RecordingReader(s, calls)))
    # Made-up connection settings for the test.
    df = jdbc.read_jdbc(spark, "jdbc:example://db", "cities", {"user": "reader"}, num_partitions=4)
    bounds, table = calls
    assert bounds[0].startswith("(SELECT MIN(id) AS lo, MAX(id) AS hi FROM cities)")
    assert table[:5] == ("cities", "id", 3, 42, 4)
    assert table[5]["user"] == "reader" and table[5]["fetchsize"] == "10000"
    assert df.schema == TABLE_SCHEMAS["cities"] and df.count() == 39


def test_rest_pages_send_basic_auth(monkeypatch):
    seen = []

    class Response:
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return b"[]"

    def fake_urlopen(request, timeout=None):
        seen.append((request.full_url, request.get_header("Authorization")))
        return Response()

    monkeypatch.setattr(rest.urllib.request, "urlopen", fake_urlopen)
    # Made-up credentials for the test.
    body = rest.fetch_page("https://gateway.example/db/reviews?page=2", "analyst", "s3cret")
    token = base64.b64encode(b"analyst:s3cret").decode()
    assert body == "[]" and seen == [("https://gateway.example/db/reviews?page=2", f"Basic {token}")]
    rest.fetch_page("https://gateway.example/db/reviews?page=3")
    assert seen[-1][1] is None


def test_pages_are_spread_over_tasks():
    reader = rest.RestPagesReader(
        {"url": "file:///x/{collection}/{page}", "collection": "c", "pages": "1-10", "pages_per_task": "4"}
    )
    assert [p.pages for p in reader.partitions()] == [[1, 2, 3, 4], [5, 6, 7, 8], [9, 10]]


def test_cluster_settings_scale_with_input():
    from estatelens.session import cluster_settings

    small, large = cluster_settings(64, input_tb=0.01), cluster_settings(8000, input_tb=100)
    assert int(small["spark.sql.shuffle.partitions"]) == 192
    assert int(large["spark.sql.shuffle.partitions"]) == 102400
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)


def test_rest_pages_retry_server_errors(monkeypatch):
    import urllib.error

    calls = []

    class Response:
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return b"[1]"

    def flaky(request, timeout=None):
        calls.append(request.full_url)
        if len(calls) == 1:
            raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)
        return Response()

    monkeypatch.setattr(rest.urllib.request, "urlopen", flaky)
    assert rest.fetch_page("https://gateway.example/p", backoff=0) == "[1]"
    assert len(calls) == 2

    def not_found(request, timeout=None):
        raise urllib.error.HTTPError(request.full_url, 404, "missing", {}, None)

    monkeypatch.setattr(rest.urllib.request, "urlopen", not_found)
    try:
        rest.fetch_page("https://gateway.example/p", backoff=0)
    except urllib.error.HTTPError as error:
        assert error.code == 404
    else:
        raise AssertionError("a 404 must not be retried into success")


def read_page(folder, body):
    with open(f"{folder}/page-1.json", "w", encoding="utf-8") as file:
        file.write(body)
    reader = rest.RestPagesReader({"url": f"file://{folder}/page-{{page}}.json", "collection": "c", "pages": "1"})
    return reader.read(reader.partitions()[0])


def test_long_pages_come_in_parts_that_take_little_memory(scratch_dir):
    import json
    import tracemalloc

    docs = [{"n": i, "t": '],[{"'} for i in range(150_000)]
    body, found = json.dumps(docs), 0
    tracemalloc.start()
    for batch in read_page(scratch_dir, body):
        found += batch.num_rows
        assert len(batch["body"][0].as_buffer()) < 2 * rest.PART_LENGTH
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 3 and peak < 4 * len(body)
    parts = [json.loads(row["body"]) for batch in read_page(scratch_dir, body) for row in batch.to_pylist()]
    assert [doc for part in parts for doc in part] == docs


def test_only_complete_arrays_are_pages(scratch_dir):
    import json

    import pytest

    for body in ("[]", " [ ] \n", '[{"a": "é"} , 2]', "[[1], [2]]\n"):
        assert [json.loads(batch["body"][0].as_py()) for batch in read_page(scratch_dir, body)] == [json.loads(body)]
    for body in ("", "busy", "{}", "[", "[1", "[1,", "[1,]", "[,1]", "[1 2]", "[1]]", '[{"a": 1}, {"a"'):
        with pytest.raises(ValueError, match="complete JSON array"):
            list(read_page(scratch_dir, body))
